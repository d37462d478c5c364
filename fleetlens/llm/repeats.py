"""Finding every window of L tokens that occurs more than once in a corpus.

Shipping every suffix of a corpus would multiply it, so windows are first filed under the
smallest hash among the short grams they contain.  Equal windows have equal grams, so they
meet under the same key, and neighbouring windows that share a gram travel as one *run*.
Text with a short period ("ha ha ha") gives one run after the other with the same windows;
they travel as one row that says how many *times* the run follows itself.

* A key with a single run has no repeat.  This settles most of a corpus by one count.
* A key whose runs are all the same text is repeated throughout, without any comparison.
* Only keys with differing runs have their texts fetched, one copy of each distinct run,
  and compared by the solver that the calling operator brings.
* A key with more distinct runs than one task should hold is spread over several shards;
  the operator then merges what the shards found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.texts import (BLOCK_BYTES, keyed_texts, mix, powers, prefix_sums, row_groups, signed,
                                 sized, span_hashes, stored, utf8, whole_groups)

SLICE = BLOCK_BYTES
FOUND_ROWS = 200_000  # with their spans, at most some 100 MB in a broadcast
RUNS = "key long, run long, doc_id long, text_key long, start long, size int, times int"
PIECES = "key long, run long, shard int, size int, tokens binary"
FOUND = "key long, run long, first int, last int"
WINDOWS = "key long, run long, shard int, start int, window long"


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    n = len(x) - width + 1
    whole = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    whole[:len(x)] = x
    rows = whole.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs_of(tokens: np.ndarray, bounds: np.ndarray, length: int, gram: int):
    """Runs of neighbouring windows under one key: (row, key, run hash, start, size, times).

    ``bounds`` cuts ``tokens`` into rows; no window crosses a cut.  Very long rows are
    worked through in slices that overlap by one window, so memory stays bounded.
    """
    for lo in range(0, max(len(tokens) - length + 1, 0), SLICE):
        part = tokens[lo:lo + SLICE + length - 1]
        sums = prefix_sums(part)
        n = len(part) - length + 1
        grams = mix((sums[gram:] - sums[:-gram]) * powers(len(sums))[1][:len(sums) - gram])
        key = sliding_min(grams, length - gram + 1)
        cuts = bounds[(bounds > lo) & (bounds < lo + len(part))] - lo
        crossing = np.zeros(n + 1, np.int32)
        np.add.at(crossing, np.clip(cuts - length + 1, 0, n), 1)
        np.add.at(crossing, np.clip(cuts, 0, n), -1)
        whole = np.cumsum(crossing[:-1]) == 0
        new = np.ones(n, bool)
        # A run ends where its gram drops out, even if the same gram follows, so that no run
        # holds one window twice.
        new[1:] = (key[1:] != key[:-1]) | (grams[:n - 1] == key[:-1]) | ~whole[:-1]
        new[cuts[cuts < n]] = True
        edges = np.append(np.flatnonzero(new | ~whole), n)
        a, size = edges[:-1], np.diff(edges)
        a, size = a[whole[a]], size[whole[a]]
        text = span_hashes(sums, a, a + size + length - 1)
        first = np.ones(len(a), bool)
        first[1:] = (text[1:] != text[:-1]) | (a[1:] != a[:-1] + size[:-1])
        first = np.flatnonzero(first)
        times = np.diff(np.append(first, len(a)))
        a, size, text = a[first], size[first], text[first]
        row = np.searchsorted(bounds, a + lo, "right") - 1
        yield row, key[a], text, a + lo - bounds[row], size, times


def list_runs(docs: DataFrame, tokenise: Callable, length: int, gram: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column(2))
            for lo, hi in row_groups(starts):
                tokens, bounds = tokenise(data[starts[lo]:starts[hi]], starts[lo:hi + 1] - starts[lo])
                for row, key, text, start, size, times in runs_of(tokens, bounds, length, gram):
                    row = pa.array(row + lo)
                    yield pa.RecordBatch.from_arrays(
                        [signed(key), signed(text), batch.column(0).take(row),
                         batch.column(1).take(row), pa.array(start), pa.array(size.astype(np.int32)),
                         pa.array(times.astype(np.int32))],
                        names=["key", "run", "doc_id", "text_key", "start", "size", "times"])

    return keyed_texts(docs).mapInArrow(run, RUNS)


def fetch(docs: DataFrame, wanted: DataFrame, tokenise: Callable, length: int,
          dtype: type) -> DataFrame:
    """Texts of one copy of each wanted run, as packed tokens."""
    lists = wanted.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(
        F.struct("start", "size", "shard", "key", "run"))).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column(0))
            lists = batch.column(1)
            for lo, hi in row_groups(starts):
                tokens, bounds = tokenise(data[starts[lo]:starts[hi]], starts[lo:hi + 1] - starts[lo])
                tokens = tokens.astype(dtype)
                part = lists.slice(lo, hi - lo)
                flat = part.flatten()
                row = np.repeat(np.arange(hi - lo), np.asarray(part.value_lengths()))
                start, size, shard, key, run = flat.flatten()
                a = bounds[row] + np.asarray(start)
                b = a + np.asarray(size) + length - 1
                yield pa.RecordBatch.from_arrays(
                    [key, run, shard, size,
                     pa.array([tokens[x:y].tobytes() for x, y in zip(a.tolist(), b.tolist())], pa.binary())],
                    names=["key", "run", "shard", "size", "tokens"])

    # A document repeated with the same id and text is cut once.
    texts = keyed_texts(docs).join(lists, ["doc_id", "text_key"])
    return texts.select("text", "parts").mapInArrow(cut, PIECES).dropDuplicates(["key", "run"])


def shard_pieces(batches: Iterator[pa.RecordBatch], dtype: type):
    """From rows sorted by key and shard: (key, run, shard, size, tokens, bounds) of several
    whole groups at a time, so a solver always sees a group's shard in one piece."""
    pa.default_memory_pool().release_unused()  # what earlier work left in this Python worker
    for table in whole_groups(batches, [0, 2]):
        data, starts = utf8(table.column(4))
        yield [np.asarray(table.column(k)) for k in range(4)] + [
            np.ascontiguousarray(data).view(dtype), starts // np.dtype(dtype).itemsize]


def repeated_windows(docs: DataFrame, name: str, tokenise: Callable, length: int, gram: int,
                     dtype: type, solve: Callable, merge: Callable,
                     shard_runs: int = 4_000) -> DataFrame:
    """(doc_id, text_key, spans): per document the sorted starts [first, last) of windows
    whose token sequence also starts anywhere else.

    ``solve(key, run, shard, size, tokens, bounds)`` marks repeated windows inside a shard;
    ``merge(windows)`` finds those repeated between the shards of one key.
    """
    runs = stored(list_runs(docs, tokenise, length, gram), f"{name}-runs")
    # One passage may be in very many documents, so runs are not shuffled by key while the
    # table of shared keys can be broadcast; a stored table lets Spark split hot keys beyond that.
    keys = stored(runs.groupBy("key").agg(F.sum("times").alias("n"), F.min("run").alias("lo"), F.max("run").alias("hi"))
                  .filter("n > 1").select("key", (F.col("lo") < F.col("hi")).alias("mixed")), f"{name}-keys")
    shared = stored(runs.join(sized(keys), "key"), f"{name}-shared")
    mixed = shared.filter("mixed")
    one = stored(mixed.groupBy("key", "run").agg(
        F.sum("times").alias("n"), F.min(F.struct("doc_id", "text_key", "start", "size")).alias("at"))
        .select("key", "run", "n", "at.*"), f"{name}-distinct")
    crowded = stored(one.groupBy("key").agg(F.count("*").alias("distinct")).filter(
        F.col("distinct") > shard_runs), f"{name}-crowded")
    one = one.join(sized(crowded), "key", "left").withColumn("shard", F.coalesce(F.pmod(
        "run", F.ceil(F.col("distinct") / shard_runs)), F.lit(-1)).cast("int")).drop("distinct")

    pieces = fetch(docs, one, tokenise, length, dtype)
    dealt = pieces.repartition("key", "shard").sortWithinPartitions("key", "shard")

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, run, shard, size, tokens, bounds in shard_pieces(batches, dtype):
            row, first, last = spans(solve(key, shard, size, tokens, bounds), bounds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[row]), pa.array(run[row]), pa.array(first), pa.array(last)],
                names=["key", "run", "first", "last"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, run, shard, size, tokens, bounds in shard_pieces(batches, dtype):
            sums = prefix_sums(tokens)
            row = np.repeat(np.arange(len(size)), size)
            start = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            a = bounds[row] + start
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[row]), pa.array(run[row]), pa.array(shard[row]),
                 pa.array(start.astype(np.int32)), signed(span_hashes(sums, a, a + length))],
                names=["key", "run", "shard", "start", "window"])

    found = dealt.mapInArrow(inside, FOUND)
    if not crowded.isEmpty():
        split = dealt.filter("shard >= 0").mapInArrow(listed, WINDOWS)
        found = found.union(merge(split).select(
            "key", "run", F.col("start").alias("first"), (F.col("start") + 1).alias("last")))
    whole = F.array(F.struct(F.lit(0).alias("first"), F.col("size").alias("last")))
    found = found.groupBy("key", "run").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    found = stored(one.join(found, ["key", "run"], "left").select(
        "key", "run", F.when(F.col("n") > 1, whole).otherwise(F.col("spans")).alias("spans")
    ).filter("spans is not null"), f"{name}-found")

    every = (shared.filter("not mixed").withColumn("spans", whole)
             .unionByName(mixed.join(sized(found, FOUND_ROWS), ["key", "run"])))
    # A run that follows itself is repeated throughout, so its span reaches to the last time.
    end = F.col("start") + (F.col("times") - 1) * F.col("size")
    return every.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list(F.transform(
        "spans", lambda s: F.struct((F.col("start") + s["first"]).alias("first"),
                                    (end + s["last"]).alias("last"))))).alias("spans"))


def spans(repeated: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turn a mark for each token into (row, first, last) runs of marks inside each row."""
    edge = np.zeros(len(repeated) + 1, bool)
    edge[bounds] = True
    first = repeated & (edge[:-1] | ~np.concatenate(([False], repeated[:-1])))
    last = repeated & (edge[1:] | ~np.concatenate((repeated[1:], [False])))
    a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(bounds, a, "right") - 1
    return row, (a - bounds[row]).astype(np.int32), (b - bounds[row]).astype(np.int32)


def covered(parts, length: int) -> list[tuple[int, int]]:
    """Merge window starts into the sorted, disjoint token ranges that the windows cover."""
    out: list[tuple[int, int]] = []
    for part in sorted((p["first"], p["last"] + length - 1) for p in parts or ()):
        if out and part[0] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], part[1]))
        else:
            out.append(part)
    return out
