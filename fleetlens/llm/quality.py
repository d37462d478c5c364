"""A quality classifier by compression.

Two zstandard dictionaries are built, from text labelled good and from text labelled bad.
A text compresses better with the dictionary it resembles, so the difference of both sizes,
relative to their sum, tells which.  Logistic regression on labelled texts outside the
dictionaries turns it, with the compressed size per byte, into a calibrated score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import read_corpus

DICTIONARY_BYTES = 110 << 10
LEVEL = 3


def build_dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they are the dictionary
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def compressors(dictionaries: list[bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for data in dictionaries:
        shared = zstandard.ZstdCompressionDict(data)
        shared.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False,
                                            write_checksum=False, write_dict_id=False))
    return out


def measure(texts: DataFrame, dictionaries: list[bytes]) -> DataFrame:
    """``texts`` with the difference and the size per byte of its column ``text`` (null is empty)."""
    names = texts.columns
    place = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good = compressors(dictionaries)
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3))
            for at, text in enumerate(batch.column(place)):
                data = text.as_buffer() or b""
                rows[at] = len(bad.compress(data)), len(good.compress(data)), max(len(data), 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((rows[:, 0] - rows[:, 1]) / (rows[:, 0] + rows[:, 1])),
                 pa.array(np.minimum(rows[:, 1] / rows[:, 2], 1.0))], names=[*names, "difference", "density"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema)
    return texts.mapInArrow(run, f"{kept}, difference double, density double")


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, list[float]]:
    """Intercept and weights by Newton's method with a slight ridge."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(features)), (features - mean) / spread])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.01 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (labels - p) - 0.01 * w)
    return float(w[0] - (w[1:] * mean / spread).sum()), (w[1:] / spread).tolist()


def score_quality(docs: DataFrame, labelled: DataFrame, samples: int = 1500, sample_chars: int = 4000,
                  calibration_rows: int = 4000, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the score of every row's whole text; near 1 means like text
    labelled 1.

    ``labelled`` has doc_id and quality (0 or 1).  The model is fitted on a bounded sample
    of it: ``samples`` openings of ``sample_chars`` per label for the dictionaries, and
    ``calibration_rows`` other whole texts.  A null text is empty.  If one label is missing,
    every score is the share of label 1 (0.5 without labels).
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    mark = F.xxhash64("doc_id")
    labelled = labelled.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    half = F.pmod(mark, F.lit(2))
    openings = {}
    for label in (0, 1):
        chosen = labelled.filter((F.col("quality") == label) & (half == 0)).orderBy(mark).limit(samples)
        rows = texts.join(F.broadcast(chosen), "doc_id").select(F.left("text", F.lit(sample_chars))).collect()
        openings[label] = [r[0].encode() for r in rows if r[0]]
    others = labelled.filter(half == 1).orderBy(mark).limit(calibration_rows)
    if not all(openings.values()):
        share = labelled.agg(F.avg("quality")).first()[0]
        return docs.select(*keep, F.lit(0.5 if share is None else float(share)).alias("score"))
    dictionaries = [build_dictionary(openings[label]) for label in (0, 1)]
    known = measure(texts.join(F.broadcast(others), "doc_id").select("quality", "text"), dictionaries).drop("text").collect()
    if not known:
        known = [(0, -0.1, 0.5), (1, 0.1, 0.5)]
    known = np.array(known, float)
    base, (a, b) = fit_logistic(known[:, 1:], known[:, 0])
    odds = F.lit(base) + F.col("difference") * a + F.col("density") * b
    return measure(docs.select(*dict.fromkeys([*keep, "text"])), dictionaries).select(*keep, (1 / (1 + F.exp(-odds))).alias("score"))


def learning_rows(labels: DataFrame) -> DataFrame:
    return labels.filter(~held_out())


def held_out():
    """A quarter of the documents, by id, never teaches the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_report(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Score and predicted label of every document, and whether it was held out."""
    scores = score_quality(read_corpus(spark, root, "documents"), learning_rows(read_corpus(spark, root, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
