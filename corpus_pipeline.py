"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before kept and
``root`` the corpus folder with its side tables, and returns a DataFrame.  ``run`` applies
the stages in order, storing each result as Parquet below the shared folder.

Document ids may be missing or repeated.  The first stage removes repeated rows and gives each
row a ``row_key`` of its own, by which the later stages tell rows apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, near_duplicates, packing, quality, suffix_arrays, tokens
from fleetlens.llm.texts import read_corpus, sized, stored


ROWS_PER_BATCH = 1000


def distinct_rows(docs: DataFrame) -> DataFrame:
    """Remove rows that repeat another in every column.  Only rows whose id occurs more than
    once are compared, so the other texts are not shuffled."""
    again = stored(docs.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("again")),
                   "pipeline-repeated-ids")
    if again.isEmpty():
        return docs
    same = F.col("doc_id").eqNullSafe(F.col("again"))
    return docs.join(sized(again), same, "left_anti").union(
        docs.join(sized(again), same, "left_semi").dropDuplicates())


def by_key(docs: DataFrame) -> DataFrame:
    """The texts under their row keys, as the operators take them."""
    return docs.select(F.col("row_key").alias("doc_id"), "text")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str, threshold: float = 0.7) -> DataFrame:
    """Keep documents that the quality classifier scores at ``threshold`` or more,
    once each, and give them their row keys.

    Python workers hold a batch of whole texts at a time, so this first stage sets the session's
    Arrow batches to fewer rows than Spark's default."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    docs = distinct_rows(docs).withColumn("row_key", F.monotonically_increasing_id())
    labels = quality.learning_rows(read_corpus(spark, root, "labels"))
    scored = quality.score_quality(docs, labels, keep=tuple(docs.columns))
    return scored.filter(F.col("score") >= threshold).drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    groups = near_duplicates.find_near_duplicates(by_key(docs)).select(
        F.col("doc_id").alias("row_key"), "component_id")
    groups = stored(groups.join(docs.select("row_key", "doc_id"), "row_key"), "pipeline-groups")
    kept = groups.groupBy("component_id").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("missing"), "doc_id", "row_key")).alias("first")).select("first.row_key")
    return docs.join(kept, "row_key", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur elsewhere out of the texts, and drop
    documents of which nothing is left.  Characters that a cut would split go too."""
    left = suffix_arrays.remove_repeated_bytes(by_key(docs)).filter("size(removed) > 0")
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    left = left.select(F.col("doc_id").alias("row_key"), text.alias("left_text"))
    text = F.coalesce("left_text", "text")
    return docs.join(left, "row_key", "left").filter("left_text is null or left_text != ''").withColumns(
        {"text": text, "n_chars": F.when(F.col("left_text").isNull(), F.col("n_chars")).otherwise(
            F.length(text)).cast("long")}).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(by_key(docs), read_corpus(spark, root, "benchmark")).select(
        F.col("doc_id").alias("row_key")).distinct()
    return docs.join(leaks, "row_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens.  Pieces carry the row key beside the id."""
    pieces = packing.pack_documents(by_key(docs), tokens.vocabulary_path()).withColumnRenamed("doc_id", "row_key")
    return pieces.join(docs.select("row_key", "doc_id"), "row_key").select(
        "doc_id", *[c for c in pieces.columns if c != "row_key"], "row_key")


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of the corpus folder."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs
