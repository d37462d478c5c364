"""Shared helpers: corpus readers, stored intermediate tables, and vectorised hashing of
whole Arrow text columns without a Python loop over rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import job_dir

BLOCK_BYTES = 1 << 18
NO_ID = -(1 << 63)

_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back: cuts the lineage with files
    that outlive any executor.  Empty results keep their schema."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, text): null texts are empty, null ids become ``NO_ID`` so that
    joins keep them.  The key tells rows apart that repeat an id with another text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.xxhash64(text).alias("text_key"), text.alias("text"))


def given_id() -> Column:
    """The document id as it was given, null where it was missing."""
    return F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column as one array, and where each row starts (one more at the end)."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)
    starts = starts[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def row_groups(starts: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes (a longer row stands alone)."""
    row, last = 0, len(starts) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
        yield row, min(end, last)
        row = end


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def prefix_sums(tokens: np.ndarray) -> np.ndarray:
    """Running polynomial hash; the hash of tokens[a:b] is (s[b] - s[a]) * inverse**a."""
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum((tokens.astype(np.uint64) + np.uint64(1)) * powers(len(tokens))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    inverse = powers(len(sums))[1]
    return mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words (runs of bytes other than ASCII white space) of all rows,
    and the number of words before each row."""
    hashes, counts, lo = [], [np.zeros(1, np.int64)], 0
    while lo < len(data):
        hi = min(len(data), lo + BLOCK_BYTES)
        while hi < len(data) and not _SPACE[data[hi]]:  # never cut inside a word
            gap = np.flatnonzero(_SPACE[data[hi:hi + BLOCK_BYTES]])
            hi = min(len(data), hi + (int(gap[0]) if len(gap) else BLOCK_BYTES))
        part = data[lo:hi]
        solid = ~_SPACE[part]
        edge = np.zeros(len(part) + 1, bool)
        inner = starts[(starts > lo) & (starts < hi)] - lo
        edge[inner] = True
        edge[0] = edge[-1] = True
        first = solid & (edge[:-1] | np.concatenate(([True], ~solid[:-1])))
        last = solid & (edge[1:] | np.concatenate((~solid[1:], [True])))
        a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes.append(span_hashes(prefix_sums(part), a, b))
        counts.append(a + lo)
        lo = hi
    begins = np.concatenate(counts)[1:]
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64),
            np.searchsorted(begins, starts, "left"))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z become a-z; every other byte stays."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[int],
                 limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``columns`` (whole numbers) into batches of about ``limit``
    bytes that never part rows with equal values there."""
    held, size, group = [], 0, None
    for whole in batches:
        for lo in range(0, whole.num_rows, 2048):
            batch = whole.slice(lo, 2048)
            groups = np.stack([np.asarray(batch.column(c)) for c in columns])
            if size >= limit:
                other = np.flatnonzero((groups != group).any(axis=0))
                if len(other):
                    yield pa.concat_batches([*held, batch.slice(0, other[0])])
                    held, size, batch = [], 0, batch.slice(other[0])
            held.append(batch)
            size += batch.nbytes
            group = groups[:, -1:]
    if held:
        yield pa.concat_batches(held)


def sized(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table of a few numbers a row for broadcast if it has at most ``rows``
    rows; a larger one is left to a shuffle join."""
    return F.broadcast(df) if df.count() <= rows else df
