"""Benchmark items inside training documents, by MinHash containment search.

Items are short and documents long, so whole-document signatures would never meet.  An item
is instead sketched by its smallest shingle hashes.  Items are partitioned by size, and a
sketch is just long enough for its partition that a document holding the wanted share of an
item must hold one of its sketched shingles.  Documents that do are verified by exact
shingle containment.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.texts import NO_ID, given_id, read_corpus, sized, stored

WORD_GAP = r"[^\p{L}\p{N}]+"


def shingles(texts: DataFrame, key: str, size: int) -> DataFrame:
    """(key, shingle) for every ``size`` neighbouring words, in lower case without signs."""
    split = F.split(F.lower("text"), WORD_GAP)
    first = F.when(F.get(split, F.lit(0)) == "", 1).otherwise(0)
    last = F.size("words") - F.when(F.element_at("words", -1) == "", 1).otherwise(0) - size
    placed = texts.filter("text is not null").select(key, split.alias("words"), first.alias("first"))
    placed = placed.filter(last >= F.col("first")).select(
        key, "words", F.explode(F.sequence(F.col("first"), last)).alias("at"))
    return placed.select(key, F.xxhash64(*[F.get("words", F.col("at") + i) for i in range(size)]).alias("shingle"))


def find_short_items(docs: DataFrame, items: DataFrame, words_per_shingle: int) -> DataFrame | None:
    """Documents that hold the whole word sequence of an item with fewer words than a shingle."""
    n_words = F.size(F.filter(F.split(F.lower("text"), WORD_GAP), lambda word: word != ""))
    short = stored(items.withColumn("size", n_words).filter(F.col("size").between(1, words_per_shingle - 1)), "leak-short-items")
    out = None
    for size, in short.select("size").distinct().collect():  # fewer than words_per_shingle sizes
        own = stored(shingles(short.filter(F.col("size") == size), "item_id", size).distinct(), "leak-short-items")
        found = shingles(docs, "doc_id", size).join(sized(own), "shingle").select("doc_id", "item_id").distinct()
        out = found if out is None else out.union(found)
    return out if out is None else out.distinct().withColumns({"n_shingles": F.lit(1), "n_found": F.lit(1)})


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8, words_per_shingle: int = 5) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_found, containment): documents that hold at least
    ``share`` of an item's distinct shingles, one row for each such item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  An item of fewer words than a
    shingle is one shingle of its own length, and must occur word for word.  Texts without words
    hold nothing and are never found.  Rows that repeat an id count as one document or item, and so
    do rows without an id.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    items = items.select(F.struct("item_id").alias("item_id"), "text")  # structs join null ids as well
    short = find_short_items(docs, items, words_per_shingle)
    own = stored(shingles(items, "item_id", words_per_shingle).distinct(), "leak-items")
    sizes = own.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    partition_end = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("n_shingles").cast("double"))))
    sketch_size = F.floor(partition_end * (1 - share) + 1e-9) + 1
    order = Window.partitionBy("item_id").orderBy(F.xxhash64("shingle"))
    sketches = own.join(sizes, "item_id").withColumn("nth", F.row_number().over(order)).filter(
        F.col("nth") <= sketch_size).select("shingle").distinct()
    sketches = stored(sketches, "leak-sketches")
    candidates = stored(shingles(docs, "doc_id", words_per_shingle).join(sized(sketches), "shingle", "left_semi")
                        .select("doc_id").distinct(), "leak-candidates")
    suspects = docs.join(sized(candidates), "doc_id", "left_semi")
    found = (shingles(suspects, "doc_id", words_per_shingle).join(sized(own), "shingle")
             .distinct().groupBy("doc_id", "item_id").agg(F.count("*").alias("n_found")))
    found = found.join(sizes, "item_id").filter(F.col("n_found") >= F.col("n_shingles") * share - 1e-9)
    found = found.select("doc_id", "item_id", "n_shingles", "n_found")
    return (found if short is None else found.union(short)).select(
        given_id(), "item_id.item_id", "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment"))


def leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the share of each item that is there."""
    return find_leaks(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
