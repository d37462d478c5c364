"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles.  In each of several independent trees,
documents branch by minwise hashes: those that share the smallest value under one random
order of shingles go to the same node, and similar sets often do.  A node that is small is
compared exhaustively, on full sets.  A large one branches again by further orders, which
the node's own path chooses.  Repeating trees makes a missed pair as unlikely as wanted.

Groups of copies must not blow up nodes.  Equal sets are one set from the start.  In a large
node every set is first compared with the node's leader, and nodes whose members are all
known to belong together are finished.

Branching loses pairs where thousands of unlike texts share most of their shingles.  Sets that
start in a large node are therefore also joined by their rarest shingles: two similar sets
always share one of these, while a passage that many texts hold comes last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import (given_id, keyed_texts, lower_ascii, mix, prefix_sums, read_corpus, row_groups,
                                 signed, sized, span_hashes, stored, utf8, whole_groups, words)

TREES, ORDERS, AGREEING = 10, 40, 20
SAMPLED_SETS, COMMON_SHINGLES = 2000, 200_000
SETS = "doc_id long, text_key long, n_shingles long, set_id long, mins array<long>, sketch array<tinyint>"
RARE = "shingle long, n int, rest int, label long, set_id long"


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row; a text with fewer words is one shingle."""
    hashes, bounds = words(lower_ascii(data), starts)
    sums = prefix_sums(hashes)
    for a, b in zip(bounds[:-1], bounds[1:]):
        first = np.arange(a, max(b - size + 1, a + 1) if b > a else a)
        yield np.unique(span_hashes(sums, first, np.minimum(first + size, b)))


def orders(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row its set's size, identity and smallest value under each order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = orders(ORDERS)
        for batch in batches:
            data, starts = utf8(batch.column(2))
            counts, names = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64)
            mins = np.zeros((batch.num_rows, ORDERS), np.uint64)
            for lo, hi in row_groups(starts):
                sets = shingle_sets(data[starts[lo]:starts[hi]], starts[lo:hi + 1] - starts[lo], size)
                for row, own in enumerate(sets, lo):
                    counts[row] = len(own)
                    if len(own):
                        names[row] = (mix(own * np.uint64(3)) + own).sum(dtype=np.uint64)
                        for k, factor in enumerate(factors):
                            mins[row, k] = (own * factor).min()
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * ORDERS
            # One byte of each value is enough to count how many two sets share.
            sketch = pa.array(mins.ravel().astype(np.uint8).view(np.int8))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts), signed(names),
                 pa.ListArray.from_arrays(offsets, signed(mins.ravel())), pa.ListArray.from_arrays(offsets, sketch)],
                names=["doc_id", "text_key", "n_shingles", "set_id", "mins", "sketch"])

    return keyed_texts(docs).mapInArrow(run, SETS)


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(set_id, shingles) of the sets in ``wanted`` (set_id, doc_id, text_key)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column(1))
            for lo, hi in row_groups(starts):
                sets = shingle_sets(data[starts[lo]:starts[hi]], starts[lo:hi + 1] - starts[lo], size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["set_id", "shingles"])

    return (keyed_texts(docs).join(wanted, ["doc_id", "text_key"]).select("set_id", "text")
            .mapInArrow(run, "set_id long, shingles binary"))


def similar(common, one, other, percent: int):
    """Whether the Jaccard similarity is at least ``percent``, in whole numbers."""
    return 100 * common >= percent * (one + other - common)


def by_rows(table: np.ndarray, judge) -> np.ndarray:
    """Apply ``judge(rows, first row)`` a few rows at a time, to keep its temporaries small."""
    return np.concatenate([judge(table[i:i + 256], i) for i in range(0, len(table), 256)])


def joined(linked: np.ndarray) -> np.ndarray:
    """For each member of a node the first member it is connected with."""
    n = len(linked)
    group = np.arange(n, dtype=np.int32)
    while ((least := by_rows(linked, lambda rows, i: np.where(rows, group, n).min(axis=1))) != group).any():
        group = least
    return group


def link_leaf(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Compare all sets of a small node; for each the first one it is connected with."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), np.float32)
    by = np.argsort(column, kind="stable")
    row, column = row[by], column[by]
    width = max(1 << 22 >> len(sets).bit_length(), 1)
    for lo in range(0, len(values), width):
        a, b = np.searchsorted(column, [lo, lo + width])
        part = np.zeros((len(sets), min(width, len(values) - lo)), np.float32)
        part[row[a:b], column[a:b] - lo] = 1
        common += part @ part.T
    return joined(by_rows(common, lambda rows, i: similar(
        rows.astype(np.int64), sizes[i:i + len(rows), None], sizes, percent)))


def distinct_nodes(rows: DataFrame) -> DataFrame:
    """(node, set_id): nodes with equal members, such as those of several trees, count once."""
    nodes = rows.groupBy("node").agg(F.array_sort(F.collect_set("set_id")).alias("members"))
    return nodes.select("members").distinct().select(
        F.xxhash64("members").alias("node"), F.explode("members").alias("set_id"))


def part_leaves(leaves: DataFrame, sets: DataFrame) -> DataFrame:
    """Part small nodes by how many of their smallest values sets share, before any full set
    is fetched.  Sets of similarity 0.8 share 32 of 40 on average, and as good as never
    fewer than AGREEING; unlike sets share a byte in 256 by chance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, [0]):
            node, ids = np.asarray(table.column(0)), np.asarray(table.column(1))
            sketches = np.asarray(table.column(2).flatten()).reshape(-1, ORDERS)
            edges = np.flatnonzero(np.diff(node)) + 1
            rows = []
            for a, b in zip([0, *edges], [*edges, len(node)]):
                agree = np.zeros((b - a, b - a), np.int8)
                for own in sketches[a:b].T:
                    agree += own[:, None] == own
                group = joined(agree >= AGREEING)
                size = np.bincount(group, minlength=b - a)[group]
                rows.append(np.stack([a + group, np.arange(a, b)], axis=1)[size > 1])
            group, row = np.concatenate(rows).T if rows else np.empty((2, 0), int)
            # The part's first set names it; part names only meet inside their node.
            yield pa.RecordBatch.from_arrays(
                [signed(mix(node[group].astype(np.uint64) ^ mix(ids[group].astype(np.uint64)))), pa.array(ids[row])],
                names=["node", "set_id"])

    return distinct_nodes(distinct_nodes(leaves).join(sets.select("set_id", "sketch"), "set_id")
                          .select("node", "set_id", "sketch").repartition("node").sortWithinPartitions("node")
                          .mapInArrow(run, "node long, set_id long"))


def compare_leaves(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar members of each small node, compared on full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, [0]):
            node, ids = np.asarray(table.column(0)), np.asarray(table.column(1))
            data, starts = utf8(table.column(2))
            values, starts = np.ascontiguousarray(data).view(np.uint64), starts // 8
            edges = np.flatnonzero(np.diff(node)) + 1
            links = [np.empty((0, 2), np.int64)]
            for a, b in zip([0, *edges], [*edges, len(node)]):
                own = [values[starts[i]:starts[i + 1]] for i in range(a, b)]
                links.append(np.stack([ids[a + link_leaf(own, percent)], ids[a:b]], axis=1))
            pairs = np.concatenate(links)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return (sets.join(sized(nodes), "set_id").select("node", "set_id", "shingles").repartition("node")
            .sortWithinPartitions("node").mapInArrow(run, "a long, b long"))


def near_leader(large: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of large nodes with ``near``: whether the set shares enough smallest values with
    the node's leader to be compared with it."""
    leaders = large.select("node", "leader").distinct().join(
        sets.select(F.col("set_id").alias("leader"), F.col("sketch").alias("first")), "leader").drop("leader")
    same = F.aggregate(F.zip_with("sketch", "first", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return large.join(sets.select("set_id", "sketch"), "set_id").join(leaders, "node").select(
        "node", "set_id", "label", "leader", "leader_label", (same >= AGREEING).alias("near"))


def linked_to_leader(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (leader, set_id) pairs whose full sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(*batch.columns[2:]):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                place = np.minimum(np.searchsorted(one, other), len(one) - 1)
                linked.append(bool(similar(int((one[place] == other).sum()), len(one), len(other), percent)))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    # Full sets are large and pairs small: the pairs go to the sets while they can be broadcast.
    first = sets.select(F.col("set_id").alias("leader"), F.col("shingles").alias("first")).join(
        sized(pairs.select("leader").distinct()), "leader", "left_semi").dropDuplicates(["leader"])
    return (sets.join(sized(pairs), "set_id").join(first, "leader")
            .select("leader", "set_id", "first", "shingles").mapInArrow(run, "leader long, set_id long").distinct())


def common_shingles(full: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of the given sets hold, sorted, and how many hold them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(own.as_buffer(), np.int64))], names=["shingle"])

    table = (full.select("shingles").mapInArrow(run, "shingle long").groupBy("shingle").count().filter("count > 1")
             .orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow())
    values, counts = np.asarray(table.column(0)).view(np.uint64), np.asarray(table.column(1))
    by = np.argsort(values)
    return values[by], counts[by]


def rarest_shingles(docs: DataFrame, crowd: DataFrame, common: tuple, size: int, percent: int) -> DataFrame:
    """Of each set in ``crowd`` (set_id, label, doc_id, text_key) so many of its rarest shingles
    that a similar set must hold one of them; ``rest`` counts the shingles from there on.

    Any order of shingles that all sets follow finds every pair; rare first keeps lists short."""
    common = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = common.value
        for batch in batches:
            data, starts = utf8(batch.column(2))
            for lo, hi in row_groups(starts):
                chosen, n = [], []
                for own in shingle_sets(data[starts[lo]:starts[hi]], starts[lo:hi + 1] - starts[lo], size):
                    seen = np.zeros(len(own), np.int64)
                    if len(values):
                        at = np.minimum(np.searchsorted(values, own), len(values) - 1)
                        seen = np.where(values[at] == own, counts[at], 0)
                    n.append(len(own))
                    chosen.append(own[np.argsort(seen, kind="stable")][:len(own) + 1 - -(-percent * len(own) // 100)])
                taken = np.array([len(c) for c in chosen])
                row, n = np.repeat(np.arange(hi - lo), taken), np.repeat(n, taken)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(taken) - taken, taken)
                yield pa.RecordBatch.from_arrays(
                    [signed(np.concatenate(chosen)), pa.array(n.astype(np.int32)), pa.array((n - nth).astype(np.int32)),
                     batch.column(1).take(pa.array(row + lo)), batch.column(0).take(pa.array(row + lo))],
                    names=["shingle", "n", "rest", "label", "set_id"])

    return (keyed_texts(docs).join(crowd, ["doc_id", "text_key"]).select("set_id", "label", "text")
            .mapInArrow(run, RARE))


def possible_pairs(shingle, n, rest, label, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, sorted by shingle and n, that share a shingle but no label and have enough
    shingles left from there on to be similar.  All rows step through their partners at once."""
    rows = np.arange(len(n))
    turn = np.flatnonzero((shingle[1:] != shingle[:-1]) | (label[1:] != label[:-1])) + 1
    turn = np.append(turn, len(n))
    skip = turn[np.searchsorted(turn, rows, "right")]
    one, other = rows, rows + 1
    while len(one):
        inside = other < len(n)
        one, other = one[inside], other[inside]
        total = percent * (n[one].astype(np.int64) + n[other])
        inside = (shingle[one] == shingle[other]) & ((100 + percent) * rest[one].astype(np.int64) >= total)
        one, other, total = one[inside], other[inside], total[inside]
        apart = label[one] != label[other]
        found = apart & ((100 + percent) * rest[other].astype(np.int64) >= total)
        if found.any():
            yield one[found], other[found]
        other = np.where(apart, other + 1, skip[other])


def crowded_links(docs: DataFrame, sets: DataFrame, crowd: DataFrame, groups: DataFrame, size: int,
                  percent: int) -> DataFrame:
    """Links (a, b) between similar sets of ``crowd`` (set_id) that ``groups`` does not connect yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, [0]):
            shingle, n, rest, label, ids = (np.asarray(column) for column in table.columns)
            for one, other in possible_pairs(shingle, n, rest, label, percent):
                a, b = ids[one], ids[other]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))],
                                                 names=["leader", "set_id"])

    crowd = stored(crowd.join(sets, "set_id").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("component", "set_id").alias("label"), "at.*"), "duplicate-crowd")
    sample = crowd.orderBy(F.xxhash64("set_id")).limit(SAMPLED_SETS).select("set_id", "doc_id", "text_key")
    common = common_shingles(full_sets(docs, F.broadcast(sample), size))
    pairs = (rarest_shingles(docs, sized(crowd), common, size, percent).repartition("shingle")
             .sortWithinPartitions("shingle", "n").mapInArrow(run, "leader long, set_id long").distinct())
    same = F.aggregate(F.zip_with("sketch", "first", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    pairs = stored(pairs.join(sets.select("set_id", "sketch"), "set_id").join(
        sets.select(F.col("set_id").alias("leader"), F.col("sketch").alias("first")), "leader")
        .filter(same >= AGREEING).select("leader", "set_id"), "duplicate-pairs")
    wanted = pairs.select("set_id").union(pairs.select("leader")).distinct()
    wanted = stored(crowd.join(wanted, "set_id").select("set_id", "doc_id", "text_key"), "duplicate-wanted")
    full = stored(full_sets(docs, sized(wanted), size), "duplicate-sets")
    return linked_to_leader(pairs, full, percent).toDF("a", "b")


def similar_sets(docs: DataFrame, sets: DataFrame, size: int, percent: int,
                 leaf_size: int) -> tuple[DataFrame, DataFrame | None]:
    """Links (a, b) that connect sets similar to each other, and the sets (set_id) that started
    in a large node, where links may be missing."""
    roots = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda i: F.xxhash64(i, F.get("mins", i)))
    rows = sets.select(F.explode(roots).alias("node"), "set_id", F.col("set_id").alias("label"))
    links, crowd, depth = None, None, 0
    while True:
        nodes = rows.groupBy("node").agg(
            F.count("*").alias("n"), F.min("label").alias("lo"), F.max("label").alias("hi"),
            F.min(F.struct("set_id", "label")).alias("first")).filter("lo < hi")
        rows = stored(rows.join(nodes, "node").select(
            "node", "set_id", "label", "n", F.col("first.set_id").alias("leader"),
            F.col("first.label").alias("leader_label")), "duplicate-nodes")
        # Sets that agree under every order stay together; they can only be compared.
        small = F.col("n") <= (leaf_size if depth < ORDERS else 1 << 62)
        leaves = stored(part_leaves(rows.filter(small), sets), "duplicate-leaves")
        large = stored(near_leader(rows.filter(~small), sets), "duplicate-large")
        pairs = stored(large.filter("near and leader != set_id").select("leader", "set_id").distinct(),
                       "duplicate-pairs")
        wanted = leaves.select("set_id").union(pairs.select("set_id")).union(pairs.select("leader")).distinct()
        wanted = stored(sets.join(wanted, "set_id").select("set_id", "at.*"), "duplicate-wanted")
        full = stored(full_sets(docs, sized(wanted), size), "duplicate-sets")
        found = stored(compare_leaves(leaves, full, percent), "duplicate-links")
        links = found if links is None else links.union(found)
        if large.isEmpty():
            return links, crowd
        if crowd is None:
            crowd = large.select("set_id").distinct()
        near = stored(linked_to_leader(pairs, full, percent), "duplicate-links")
        links = links.union(near)
        # Members linked to the leader take its label; a node under one label is finished.
        large = large.join(near.withColumn("linked", F.lit(True)), ["leader", "set_id"], "left").withColumn(
            "linked", F.coalesce("linked", F.col("leader") == F.col("set_id")))
        # Below the first levels a node has 1 / 0.8 branches on average: less similar sets
        # then die out instead of multiplying.
        branches = F.lit(2) if depth < 2 else F.when(F.pmod(F.xxhash64("node"), F.lit(4)) == 0, 2).otherwise(1)
        order = F.transform(F.sequence(F.lit(1), branches), lambda i: (
            F.pmod(F.xxhash64("node", i), F.lit(ORDERS - TREES)) + TREES).cast("int"))
        rows = (large.withColumn("label", F.when(F.col("linked"), F.col("leader_label")).otherwise(F.col("label")))
                .join(sets.select("set_id", "mins"), "set_id")
                .select("node", "set_id", "label", "mins", F.explode(F.array_distinct(order)).alias("order"))
                .select(F.xxhash64("node", "order", F.get("mins", F.col("order"))).alias("node"), "set_id", "label"))
        depth += 1


def connected(links: DataFrame) -> DataFrame:
    """(id, component): each linked id with the smallest id it can reach.

    Every step hangs the neighbours of an id onto the smallest among them, first the larger
    neighbours, then the smaller ones, until only stars are left."""
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "duplicate-links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        after = stored(small.select("b", "m").filter("b != m").union(small.select("a", "m")).distinct()
                       .toDF("a", "b"), "duplicate-links")
        if after.count() == links.count() and after.join(links, ["a", "b"], "left_anti").isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links = after


def find_near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80,
                         leaf_size: int = 4000) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): documents linked by a Jaccard similarity of
    at least ``percent`` share the smallest doc_id of their component, which is kept.

    ``docs`` has doc_id and text; A-Z count as a-z, words end at ASCII white space.  Texts
    without words are linked with nothing.  Equal texts are always linked.  A pair of
    different ones is missed with a chance of about 0.2 ** 10, or where fewer than AGREEING of
    their smallest values agree.  Rows that repeat an id are all returned; rows without an id are never kept while their component has one.
    """
    every = stored(describe_sets(docs, words_per_shingle), "duplicate-texts")
    sets = every.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_key", "mins", "sketch")).alias("first")).select(
        "set_id", F.struct("first.doc_id", "first.text_key").alias("at"), "first.mins", "first.sketch")
    sets = stored(sets, "duplicate-distinct")
    links, crowd = similar_sets(docs, sets, words_per_shingle, percent, leaf_size)
    groups = connected(links)
    if crowd is not None:
        more = crowded_links(docs, sets, crowd, groups, words_per_shingle, percent)
        groups = connected(groups.toDF("a", "b").union(more))
    every = every.select("doc_id", "n_shingles", "set_id").join(
        groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        given_id(), "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("component"))
    least = every.groupBy("component").agg(F.min("doc_id").alias("component_id")).filter("component is not null")
    component = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return every.join(least, "component", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents over shingles of four words."""
    return find_near_duplicates(read_corpus(spark, root, "documents"), words_per_shingle=4)
