"""The corpus pipeline on rows with repeated and missing ids."""

import os.path
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_repeated_and_missing_ids(spark, tmp_path):
    """All texts and the benchmark item are made up."""
    rng = random.Random(3)
    prose = lambda n: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n))
    item, twice, copied, cut = prose(20), prose(60), prose(80), prose(40)
    texts = [
        (1, twice), (1, twice),  # a row that occurs twice
        (2, copied), (3, copied + " more"), (3, prose(50)),  # an id with a near copy and another text
        (4, cut + " " + prose(90)), (4, cut + " " + prose(95)),  # an id with two texts that share a passage
        (None, prose(50)), (None, prose(50) + " " + item), (None, copied), (None, " "), (None, " "),
        (5, prose(30) + " " + item), (6, prose(30))]
    rows = [(i, t, "en", "test", len(t)) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(6, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = corpus_pipeline.read_corpus(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        if name == "quality":  # one label cannot tell good texts from bad ones
            docs = corpus_pipeline.stored(corpus_pipeline.drop_poor_texts(spark, docs, str(tmp_path), 0), "test")
        else:
            docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
    left = [(r.doc_id, r.text) for r in docs.collect()]
    shared = len(os.path.commonprefix([texts[5][1], texts[6][1]]))
    want = [texts[i] for i in (0, 2, 4, 7, 10, 13)] + [(4, t[shared:]) for _, t in texts[5:7]]
    assert sorted((i or 0, t.strip()) for i, t in left) == sorted((i or 0, t.strip()) for i, t in want)
