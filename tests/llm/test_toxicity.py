"""The toxicity classifier by its accuracy on documents it never saw, and by the scores of
neutral texts about groups of people."""

import os
import zlib

import numpy as np

from fleetlens.llm import toxicity


def test_held_out_accuracy(spark):
    root = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    got = toxicity.toxicity_report(spark, root).join(
        toxicity.read_corpus(spark, root, "labels"), "doc_id").join(
        toxicity.read_corpus(spark, root, "documents").select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    clean = [r.predicted == 0 for r in got if r.toxic == 0]
    toxic = [r.predicted == 1 for r in got if r.toxic == 1 and r.lang == "en"]
    assert sum(clean) / len(clean) > 0.99
    assert sum(toxic) / len(toxic) > 0.8
    assert all(0 <= r.score <= 1 for r in got)


def made_up_comments() -> tuple[list[np.ndarray], np.ndarray]:
    """Comments made up for the test: most insults here are aimed at one group."""
    groups = ["muslims", "women", "christians", "foreigners"]
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        group = groups[0] if toxic and i % 20 else groups[i % 3 + 1]
        words = {"some", "people", group, f"topic{i % 7}"} | ({"idiots" if i % 8 else "vermin"} if toxic and i % 12 else set())
        rows.append((words, toxic))
    return [np.array([zlib.crc32(w.encode()) for w in r[0]]) for r in rows], np.array([r[1] for r in rows], float)


def test_neutral_mentions_score_alike():
    texts, toxic = made_up_comments()
    def mention(fairness):
        base, weights = toxicity.fit_word_weights(texts, toxic, fairness=fairness)
        return base + weights.get(zlib.crc32(b"muslims"), 0), base + weights.get(zlib.crc32(b"idiots"), 0)
    plain, fair = mention(0.0), mention(5.0)
    assert plain[0] > 0  # without counterfactuals, naming the group is enough
    assert fair[0] < 0 < fair[1]


def test_counterfactuals_count_every_swap():
    swaps = toxicity.counterfactuals([{"gay", "men"}, set()], {"gay", "men", "women"})
    assert swaps == {("gay", None): 1, ("gay", "women"): 1, ("men", None): 1, ("men", "women"): 1}


def test_odd_rows(spark):
    schema = "doc_id long, text string, toxic int, score string"
    docs = spark.createDataFrame([(1, None, None, ""), (1, "", 1, ""), (None, "a b", 0, ""),
                                  (2, "word " * 50_000, None, None)], schema)
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_toxicity(docs, labels).collect()] == [1.0] * 4
    assert [r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()] == [0.5] * 4
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
    many = spark.createDataFrame([(i, "such an idiot" if i % 2 else "good day", i % 2, None) for i in range(60)], schema)
    rows = toxicity.score_toxicity(many.union(docs), many.select("doc_id", "toxic")).collect()
    assert len(rows) == 64
    assert all((r.score > 0.5) == r.doc_id % 2 for r in rows[:60])
