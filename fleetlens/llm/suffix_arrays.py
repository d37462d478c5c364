"""Removal of byte strings that a corpus repeats, by suffix arrays.

Each shard of candidate text is ordered by a suffix array, built by Larsson-Sadakane
refinement in numpy; common prefixes of neighbours follow by Kasai's rule, for all pieces
of the shard in step.  Shards that share a key are merged by binary search.
``repeats`` explains how text is dealt to shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.repeats import covered, repeated_windows
from fleetlens.llm.texts import given_id, keyed_texts, read_corpus

MERGE_GROUPS = 1024


def octets(tokens: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number, zeros past the end."""
    out = np.zeros(len(tokens) + 1, np.uint64)
    out[:-1] = tokens
    for step in (1, 2, 4):
        moved = np.zeros_like(out)
        moved[:-step] = out[step:]
        out = (out << np.uint64(8 * step)) | moved
    return out


def suffix_order(first: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` bytes that follow (or more), given the order of
    the first eight.  Only groups that are still tied are sorted again, by the rank of what
    follows them, so the known depth doubles each time."""
    n = len(first)
    order = np.argsort(first, kind="stable")
    ranked = first[order]
    head = np.append(True, ranked[1:] != ranked[:-1])
    rank = np.empty(n, np.int64)
    place, known = np.arange(n), 8
    rank[order] = np.maximum.accumulate(np.where(head, place, 0))
    while known < depth:
        tied = ~(head & np.append(head[1:], True))
        place = place[tied]
        if not len(place):
            break
        at = order[place]
        key = (rank[at] << 32) | rank[np.minimum(at + known, n - 1)]
        by = np.argsort(key, kind="stable")
        key, at = key[by], at[by]
        order[place] = at
        head = np.append(True, key[1:] != key[:-1])
        rank[at] = np.maximum.accumulate(np.where(head, place, 0))
        known *= 2
    return order


def common_prefixes(first: np.ndarray, before: np.ndarray, place: np.ndarray, start: np.ndarray,
                    size: np.ndarray, length: int) -> np.ndarray:
    """Bytes (``length`` at most) that each window shares with the one ordered before it.

    Moving one byte on loses at most one common byte, so each piece is walked once; all
    pieces move in step, eight bytes at a time.  ``before`` is -1 where nothing precedes;
    ``place`` is each window's place in the order, -1 where no window starts.
    """
    shared = np.zeros(len(before), np.int32)
    last = len(first) - 1
    at, end, have = start.copy(), start + size, np.zeros(len(start), np.int64)
    while len(at):
        other = before[at]
        differ = first[np.minimum(at + have, last)] ^ first[np.minimum(other + have, last)]
        same = np.zeros(len(at), np.int64)
        for k in range(1, 9):
            same += differ < np.uint64(1 << (64 - 8 * k)) if k < 8 else differ == 0
        have = np.where(other < 0, 0, np.minimum(have + same, length))
        done = (other < 0) | (same < 8) | (have == length)
        here, known = at[done], have[done]
        shared[here] = known
        # The rule needs the window after the other one to be ordered before the next one here.
        # Where the other piece ends, or windows equal as far as they were sorted are followed
        # by differing bytes, start anew.
        after = place[np.minimum(other[done] + 1, last)]
        follows = (other[done] >= 0) & (after >= 0) & (after < place[np.minimum(here + 1, last)])
        at[done] += 1
        have[done] = np.where(follows, np.maximum(known - 1, 0), 0)
        left = at < end
        at, end, have = at[left], end[left], have[left]
    return shared


def repeated_in_shard(key, shard, size, tokens, bounds, length: int) -> np.ndarray:
    first = octets(tokens)
    start = bounds[:-1]
    edge = np.zeros(len(first) + 1, np.int32)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + size, -1)
    window = np.cumsum(edge[:-1]) > 0
    order = suffix_order(first, length)
    order = order[window[order]]
    before, place = np.full((2, len(first)), -1)
    before[order[1:]] = order[:-1]
    place[order] = np.arange(len(order))
    shared = common_prefixes(first, before, place, start, size.astype(np.int64), length) >= length
    repeated = shared.copy()
    repeated[before[shared]] = True
    return repeated[:len(tokens)]


def merge_shards(windows: DataFrame) -> DataFrame:
    """Windows of split keys that occur more than once over all shards: their hashes are
    sorted, and each is looked up for how many places it takes."""
    def search(table: pa.Table) -> pa.Table:
        own = np.asarray(table.column("window"))
        ranked = np.sort(own)
        places = np.searchsorted(ranked, own, "right") - np.searchsorted(ranked, own, "left")
        return table.filter(pa.array(places > 1)).select(["key", "run", "start"])

    return windows.groupBy("key", F.pmod("window", F.lit(MERGE_GROUPS))).applyInArrow(
        search, "key long, run long, start int")


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere
    else in ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns per row doc_id, n_bytes, removed (sorted byte ranges [first, last)) and kept
    (binary: a cut may fall inside a character).  A null or empty text gives no bytes; rows
    that repeat an id count as places of their own; a null id stays null.
    """
    found = repeated_windows(
        docs, "repeated-bytes", lambda data, starts: (data, starts), length, 64, np.uint8,
        lambda *shard: repeated_in_shard(*shard, length), merge_shards)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, parts in zip(batch.column(1), batch.column(2)):
                data, at, left = text.as_buffer().to_pybytes(), 0, []
                ranges = covered(parts.as_py(), length)
                for first, last in ranges:
                    left.append(data[at:first])
                    at = last
                left.append(data[at:])
                sizes.append(len(data))
                removed.append([{"first": a, "last": b} for a, b in ranges])
                kept.append(b"".join(left))
            ranges_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, ranges_type),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return (keyed_texts(docs).join(found, ["doc_id", "text_key"], "left")
            .select(given_id(), "text", "spans").mapInArrow(
                cut, "doc_id long, n_bytes long, removed array<struct<first:long,last:long>>, kept binary"))


def repeated_byte_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what removing repeated 200-byte strings takes and leaves."""
    out = remove_repeated_bytes(read_corpus(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
