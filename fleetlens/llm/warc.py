"""Web archives: writing pages as WARC records, and reading damaged archives.

Each record is a gzip member of its own.  Payloads that were written before become revisit
records.  The reader checks every record; after a failed check it searches for the next
member, or the next version line of an uncompressed archive, goes on from there, and logs
the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import read_corpus, sized, stored
from fleetlens.session import job_dir

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
ARCHIVES = "path string, records long, bytes long"
RECORDS = ("path string, first long, last long, problem string, record_id string, record_type string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary")
PAGE = re.compile(r"<urn:page:(-?\d+)>")


def record(page_id, url, payload: bytes, digest: str, size: int, refers_to, date: str) -> bytes:
    """One record: an HTTP response, or a revisit that holds only its headers."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 1000,
                   archive_bytes: int = 16 << 20) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) below ``folder``, which all
    executors must reach, and return the archives as path, records and bytes.

    Of equal payloads of at least ``least_revisit`` bytes, the row with the largest page_id
    holds the payload and the others revisit it.  A null page is empty.  An archive that a
    lost executor left behind is not in the result, so readers never see a record twice.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.cast("binary").alias("payload"),
                         F.sha1(html.cast("binary")).alias("digest"),
                         F.octet_length(html).cast("long").alias("size"))
    # Only digests are shuffled to find equal payloads; pages are written where they are read.
    keepers = stored(pages.filter(F.col("size") >= least_revisit).groupBy("digest").agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("n")).filter("n > 1").drop("n"), "warc-repeated")
    refers_to = F.when((F.col("size") >= least_revisit) & (F.col("page_id") != F.col("keeper")), F.col("keeper"))
    pages = pages.join(sized(keepers), "digest", "left").select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "digest", "size",
        refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        name, out, records, size = "", None, 0, 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records], "bytes": [size]})

        for batch in batches:
            for row in range(batch.num_rows):
                values = [column[row].as_py() for column in batch.columns]
                if out is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                packer = zlib.compressobj(4, wbits=31)
                data = packer.compress(record(*values[:2], values[2] or b"", *values[3:], date)) + packer.flush()
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= archive_bytes:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return stored(pages.mapInArrow(write, ARCHIVES), "warc-archives")


def parse(data: bytes) -> tuple[dict, int]:
    """The record at the start of ``data`` and its length; ValueError says why it fails."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not data.startswith(VERSION) or not found:
        raise ValueError("no record header")
    fields = dict(re.findall(r"^([\w-]+):[ \t]*(.*?)\r?$", head.decode("utf-8", "replace"), re.M))
    fields = {name.lower(): value for name, value in fields.items()}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    size = int(fields["content-length"])
    block = rest[:size]
    if len(block) < size or rest[size:size + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != hashlib.sha1(block).hexdigest():
        raise ValueError("wrong block digest")
    return fields | {"block": block}, len(head) + 4 + size + 4


def unpack(data: bytes, at: int) -> tuple[bytes, int]:
    """The gzip member at ``at`` and its packed length."""
    unpacker, parts, fed = zlib.decompressobj(wbits=31), [], at
    while not unpacker.eof:
        if fed >= len(data):
            raise ValueError("cut member")
        parts.append(unpacker.decompress(data[fed:fed + (1 << 15)]))
        fed = min(fed + (1 << 15), len(data))
    return b"".join(parts), fed - len(unpacker.unused_data) - at


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | str]]:
    """(first, last, record or problem) over all bytes of an archive, in order.

    A problem covers everything up to the next place where a record reads without fault.
    """
    at, gap, why = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                plain, size = unpack(data, at)
                found, used = parse(plain)
                if used != len(plain):
                    raise ValueError("more than one record in a member")
            else:
                after = data.find(b"\r\n\r\n", at, at + (1 << 16))
                length = re.search(rb"(?i)\ncontent-length:[ \t]*(\d{1,15})\r", data[at:after]) if after > 0 else None
                end = after + 8 + int(length[1]) if length else at + (1 << 16)
                found, size = parse(data[at:end])
        except (ValueError, zlib.error) as problem:
            if gap is None:
                gap, why = at, str(problem)
            places = [p for p in (data.find(MEMBER, at + 1), data.find(VERSION, at + 1)) if p >= 0]
            at = min(places, default=len(data))
            continue
        if gap is not None:
            yield gap, at, why
            gap = None
        yield at, at + size, found
        at += size
    if gap is not None:
        yield gap, len(data), why


def deal_out(archives: DataFrame, task_bytes: int = 64 << 20) -> DataFrame:
    """Spread archives (path, bytes) over tasks that each read about ``task_bytes``.  The rows
    are tiny, so without a given number Spark would merge them into one task."""
    files, size = archives.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, size // task_bytes + 1)
    return archives.repartition(max(1, min(files, tasks)))


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named in column ``path``, and every gap.

    Gaps have a ``problem`` and the byte range [first, last) that could not be read;
    records have none.  Payload size and digest are those of the full payload, which a
    revisit does not hold itself.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, types)))
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = fs.FileSystem.from_uri(path)
                with system.open_input_stream(place, compression=None) as file:
                    data = file.read()
                rows, size = [], 0
                for first, last, found in salvage(data):
                    rows.append(describe(path, first, last, found))
                    size += len(rows[-1][-1] or b"")
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    return archives.select("path").mapInArrow(read, RECORDS)


def describe(path: str, first: int, last: int, found: dict | str) -> tuple:
    if isinstance(found, str):
        return path, first, last, found, None, None, None, None, None, None
    head, _, payload = found["block"].partition(b"\r\n\r\n")
    kind, digest = found.get("warc-type"), found.get("warc-payload-digest", "").removeprefix("sha1:")
    size = len(payload)
    if kind == "revisit":
        told = re.search(rb"(?im)^content-length:[ \t]*(\d+)", head)
        size, payload = int(told[1]) if told else None, None
    else:
        digest = hashlib.sha1(payload).hexdigest()
    return (path, first, last, None, found.get("warc-record-id"), kind, found.get("warc-refers-to"),
            digest, size, payload)


def all_records(archives: DataFrame, found: DataFrame) -> DataFrame:
    """The records in ``found``, a stored result of ``read_archives``.  They must be as many as
    ``archives`` says were written; if not, the error tells where the first gaps are."""
    written = archives.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    records = found.filter("problem is null")
    read = records.count()
    if read != written:
        gaps = found.filter("problem is not null").select("path", "first", "last", "problem").limit(10).collect()
        raise RuntimeError(f"read {read} of {written} records; gaps: " + "; ".join(
            f"{g.path} bytes {g['first']} to {g['last']}, {g.problem}" for g in gaps))
    return records


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and report what each record holds.  Records
    and gaps are stored without their payloads, so every gap stays on record."""
    archives = write_archives(read_corpus(spark, root, "pages"), job_dir(spark, "warc"))
    found = stored(read_archives(deal_out(archives)).drop("payload"), "warc-records")
    page = lambda column: F.regexp_extract(column, PAGE.pattern, 1).try_cast("long")
    return all_records(archives, found).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
