"""Packing tokenised documents into training sequences of a fixed length.

Packing works on the histogram of piece lengths, which has at most ``capacity`` bars
whatever the size of the corpus.  Lengths are placed longest first, each into the packs
that are still shortest, and equal packs are kept as one pattern with a count.  Pieces then
find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.texts import read_corpus, stored
from fleetlens.llm.tokens import codec, vocabulary_path

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SLOTS = "length long, first long, last long, offset long, sequence long"


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Packing patterns as (number of packs, lengths in a pack)."""
    open_packs: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)  # by free space
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            space = max((s for s, packs in open_packs.items() if packs and s >= length), default=None)
            if space is None:
                open_packs[capacity - length].append((left, [length]))
                break
            count, pack = open_packs[space].pop()
            used = min(count, left)
            open_packs[space - length].append((used, [*pack, length]))
            if count > used:
                open_packs[space].append((count - used, pack))
            left -= used
    return [pack for packs in open_packs.values() for pack in packs]


def slots(patterns: list[tuple[int, list[int]]]) -> list[tuple]:
    """For each place of each pattern the ranks of the pieces that go there."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for count, pack in patterns:
        offset = 0
        for length in pack:
            rows.append((length, taken[length], taken[length] + count, offset, sequence))
            taken[length] += count
            offset += length
        sequence += count
    return rows


def cut_documents(docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise each text, end it with ``end_id`` and cut it into pieces of ``capacity``."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(vocabulary.value).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py()), np.array([end_id], "<u4"))
                rows += [(doc_id, a, min(capacity, len(ids) - a), zlib.crc32(ids[a:a + capacity]), len(ids))
                         for a in range(0, len(ids), capacity)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows)] if rows else
                [pa.array([], pa.int64())] * 5,
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 1024, end_id: int = 0,
                   rows_per_bucket: int = 250_000) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every token of every document lies in exactly one piece, and pieces fill each sequence
    from 0 without gaps.  A null or empty text is its end token alone; repeated rows are
    packed as documents of their own; a null id stays null.
    """
    pieces = stored(cut_documents(docs, vocabulary_file, capacity, end_id), "packing-pieces")
    # Ranks within a length are numbered bucket by bucket.  A length gets as many buckets as its
    # pieces need, so that a common one, such as that of full pieces, spreads out.
    needed = pieces.groupBy("length").agg(F.ceil(F.count("*") / rows_per_bucket).alias("buckets"))
    needed = docs.sparkSession.createDataFrame(needed.collect(), "length long, buckets long")  # capacity rows at most
    pieces = pieces.join(F.broadcast(needed), "length").withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "start"), "buckets"))
    counts = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n")).collect()
    histogram, before = defaultdict(int), []
    for length, bucket, n in sorted(counts):
        before.append((length, bucket, histogram[length]))
        histogram[length] += n
    spark = docs.sparkSession
    places = spark.createDataFrame(slots(shortest_pack_first(histogram, capacity)), SLOTS)
    before = spark.createDataFrame(before, "length long, bucket long, before long")
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "start")
    ranked = (pieces.withColumn("nth", F.row_number().over(order) - 1)
              .join(F.broadcast(before), ["length", "bucket"])  # a row for each bucket
              .withColumn("rank", F.col("before") + F.col("nth")))
    # Each length splits at most one pattern and opens at most one, so places are bounded too.
    return ranked.join(F.broadcast(places), "length").filter("rank >= first and rank < last").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def packing_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens."""
    return pack_documents(read_corpus(spark, root, "documents"), vocabulary_path(tokenizer_dir))
