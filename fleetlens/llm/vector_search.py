"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more component that makes all of them equally long.  Distances then order
as inner products do, and obey the triangle inequality.  Each vector is keyed by its
nearest pivot and its distance from it; sorted by that key, blocks of vectors are annuli
around a pivot.  A query first searches its own annulus, which bounds the score it has to
beat.  Of the other annuli it visits only those that can hold a point that near, and each
visit tightens the bound for the next.

The index is cut into shards of sorted keys.  A pivot with very many vectors has several
shards, so queries and annuli meet by shard and pivot, not by pivot alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.texts import read_corpus, stored

SHARD_BYTES = 32 << 20
REMEMBERED = 256  # blocks of queries whose best scores a task keeps
KEYED = "vec_id long, is_query boolean, vector binary, cell int, distance double"
BLOCKS = ("cell int, low double, high double, ids binary, vectors binary, distances binary, "
          "query_ids binary, queries binary, floors binary")
# How components are packed, by the type that holds products exactly.
WHOLE = {np.float64: np.int32, np.longdouble: np.int64}
HITS = "query_id long, vec_id long, score long"


def matrix(binary: bytes, width: int, exact: type = np.float64) -> np.ndarray:
    """Packed vectors as numbers of a type in which their products are exact."""
    return np.frombuffer(binary, WHOLE[exact]).reshape(-1, width).astype(exact)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's k highest finite scores, ties to smaller ids."""
    if scores.shape[1] > k:
        scores = np.where(scores >= -np.partition(-scores, k - 1, axis=1)[:, k - 1:k], scores, -np.inf)
    row, column = np.nonzero(np.isfinite(scores))
    by = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[by], column[by]
    first = np.searchsorted(row, row)
    keep = np.arange(len(row)) - first < k
    return row[keep], column[keep]


def top_inner_products(vectors: DataFrame, k: int = 5, pivots: int | None = None,
                       block_rows: int = 2048) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, as query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id.

    ``vectors`` has vec_id, vector (array of whole numbers) and is_query; every other row is
    a candidate.  Rows without an id or vector take no part, rows repeating an id count
    once, and shorter vectors end in zeros.  Pivots are a sample of the rows, by default 32 to
    1,024 of them, growing with the square root of their number; every row is indexed, so
    results are exact whatever the sample.  Products must fit a long.  A vector far
    longer than the others leaves results right, but the index then excludes little.
    """
    spark = vectors.sparkSession
    vectors = vectors.filter("vec_id is not null and vector is not null").dropDuplicates(["vec_id"])
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows, width, longest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if longest >= 2 ** 63:
        raise ValueError("products of these vectors don't fit a long")
    pivots = pivots or min(max(32, round(rows ** 0.5 / 8)), 1024)
    shards = max(spark.sparkContext.defaultParallelism, -(-rows * width * 4 // SHARD_BYTES))
    exact = np.float64 if longest < 2 ** 53 else np.longdouble
    slack = 1e-6 + 1e-7 * longest ** 0.5  # rounding of distances
    vector = F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector")))
    vectors = vectors.select("vec_id", "is_query", vector.cast("array<long>").alias("vector"))
    centres = np.array([r.vector for r in vectors.orderBy(F.xxhash64("vec_id")).limit(pivots).collect()], float)
    beyond = np.sqrt(longest - (centres ** 2).sum(axis=1))

    def distances(points: np.ndarray, extra: np.ndarray) -> np.ndarray:
        """From every pivot; ``extra`` is the added component."""
        apart = ((points ** 2).sum(axis=1) + extra ** 2)[:, None] + longest - 2 * (
            points @ centres.T + extra[:, None] * beyond)
        return np.sqrt(np.maximum(apart, 0))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = np.asarray(batch.column(2).flatten()).astype(WHOLE[exact]).reshape(-1, width)
            points = whole.astype(float)
            far = distances(points, np.sqrt(np.maximum(longest - (points ** 2).sum(axis=1), 0)))
            cell = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([v.tobytes() for v in whole], pa.binary()),
                 pa.array(cell.astype(np.int32)), pa.array(far[np.arange(len(cell)), cell])],
                names=["vec_id", "is_query", "vector", "cell", "distance"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.asarray(batch.column(3))
            edges = np.flatnonzero(np.diff(cells, prepend=-1, append=-1)) if len(cells) else []
            cuts = sorted({*map(int, edges), *range(0, len(cells), block_rows), len(cells)})
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                ids, far = np.asarray(part.column(0)), np.asarray(part.column(4))
                packed = b"".join(part.column(2).to_pylist())
                asked = np.asarray(part.column(1).fill_null(False))
                points = matrix(packed, width, exact)
                scores = points[asked] @ points.T
                scores[ids[asked][:, None] == ids] = -np.inf
                floors = np.full(len(scores), -np.inf, exact)
                if scores.shape[1] > k:
                    floors = -np.partition(-scores, k - 1, axis=1)[:, k - 1] if len(scores) else floors
                rows.append((int(cells[a]), far.min(), far.max(), ids.tobytes(), packed, far.tobytes(),
                             ids[asked].tobytes(), points[asked].astype(WHOLE[exact]).tobytes(), floors.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [
                        pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 6])],
                    names=[f.split()[0] for f in BLOCKS.split(", ")])

    def reach(ids: np.ndarray, queries: np.ndarray, floors: np.ndarray):
        """Distance of each query from the pivots, and how far a better point can be."""
        queries = queries.astype(float)
        radius = np.sqrt(np.maximum((queries ** 2).sum(axis=1) + longest - 2 * floors.astype(float), 0))
        return distances(queries, np.zeros(len(ids))), radius * (1 + 1e-9) + slack

    def annuli(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block of queries once for every part of the index that it has to visit, with the
        distances to visit there."""
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["query_ids"], np.int64)
                far, radius = reach(ids, matrix(row["queries"], width, exact), np.frombuffer(row["floors"], exact))
                nearest, farthest = (far - radius[:, None]).min(axis=0), (far + radius[:, None]).max(axis=0)
                visit = np.flatnonzero((nearest[cells] <= highs) & (farthest[cells] >= lows))
                for part in np.split(visit, range(32, len(visit), 32)):
                    yield pa.RecordBatch.from_pydict({
                        "shard": shard_of[part], "cell": cells[part], "nearest": nearest[cells[part]],
                        "farthest": farthest[cells[part]],
                        **{c: pa.array([row[c]] * len(part), pa.binary()) for c in ("query_ids", "queries", "floors")}})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, np.ndarray] = {}  # the k best scores of each query in this task
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                asked, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                if row["query_ids"] not in seen:
                    if len(seen) == REMEMBERED:
                        seen.clear()
                    seen[row["query_ids"]] = np.full((len(asked), k), -np.inf, exact)
                top = seen[row["query_ids"]]
                floors = np.maximum(np.frombuffer(row["floors"], exact), top.min(axis=1))
                queries = matrix(row["queries"], width, exact)
                far, radius = reach(asked, queries, floors)
                far = far[:, row["cell"]]
                visit = np.flatnonzero((far - radius <= row["high"]) & (far + radius >= row["low"]))
                scores = queries[visit] @ matrix(row["vectors"], width, exact).T
                scores[(asked[visit][:, None] == ids) | (scores < floors[visit][:, None])] = -np.inf
                top[visit] = -np.partition(-np.hstack([top[visit], scores]), k - 1, axis=1)[:, :k]
                r, c = best(scores, ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[visit][r]), pa.array(ids[c]), pa.array(scores[r, c].astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    index = stored(vectors.mapInArrow(key, KEYED).repartitionByRange(shards, "cell", "distance", "vec_id")
                   .sortWithinPartitions("cell", "distance").mapInArrow(block, BLOCKS)
                   .withColumn("shard", F.spark_partition_id()), "vector-index")
    # What each shard holds around each pivot: at most a row for every shard and every pivot.
    parts = index.groupBy("shard", "cell").agg(F.min("low"), F.max("high")).collect()
    shard_of, cells = np.array([r[:2] for r in parts], np.int32).reshape(-1, 2).T
    lows, highs = np.array([r[2:] for r in parts], float).reshape(-1, 2).T
    queries = index.filter(F.octet_length("query_ids") > 0).select("query_ids", "queries", "floors").mapInArrow(
        annuli, "shard int, cell int, nearest double, farthest double, query_ids binary, queries binary, floors binary")
    blocks = index.select("shard", "cell", "low", "high", "ids", "vectors")
    hits = blocks.join(queries, ["shard", "cell"]).filter("nearest <= high and farthest >= low").mapInArrow(search, HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vector_report(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, components
    scaled to whole numbers.  Vectors with missing or non-finite components take no part."""
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_inner_products(read_corpus(spark, root, "embeddings").filter(sound).select(
        F.col("vec_id").cast("long"), whole.alias("vector"), (F.col("vec_id") % 50 == 0).alias("is_query")))
