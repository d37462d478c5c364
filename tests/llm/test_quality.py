"""The quality classifier by its accuracy on documents it never saw."""

import os

from fleetlens.llm import quality


def test_held_out_accuracy(spark):
    root = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    got = quality.quality_report(spark, root).join(
        quality.read_corpus(spark, root, "labels"), "doc_id").filter("held_out").collect()
    right = {label: [r.predicted == label for r in got if r.quality == label] for label in (0, 1)}
    assert sum(right[1]) / len(right[1]) > 0.97
    assert sum(right[0]) / len(right[0]) > 0.8
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    schema = "doc_id long, text string, quality int, score string"
    docs = spark.createDataFrame([(1, None, None, ""), (1, "", 1, ""), (None, "a b", 0, ""),
                                  (2, "word " * 50_000, None, None)], schema)
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    assert [r.score for r in quality.score_quality(docs, labels).collect()] == [1.0] * 4
    assert [r.score for r in quality.score_quality(docs, labels.limit(0)).collect()] == [0.5] * 4
    assert quality.score_quality(docs.limit(0), labels).count() == 0
    many = spark.createDataFrame([(i, f"good prose number {i}" if i % 2 else f"$$ {i} ##", i % 2, None)
                                  for i in range(60)], schema)
    rows = quality.score_quality(many, many.select("doc_id", "quality")).collect()
    assert len(rows) == 60 and all(0 <= r.score <= 1 for r in rows)
