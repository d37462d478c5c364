"""A toxicity classifier that is trained not to react to the mention of a group of people.

Texts are described by the words they hold, and logistic regression gives each word a weight.
A group that is often insulted would earn a weight of its own, and neutral texts about it would
look toxic.  So wherever a labelled text names a group, its counterfactuals, the same text with
another group in that place, are added, and training penalises every change of score between
them.  An L1 penalty leaves weights to the few words that matter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import read_corpus

WORD = re.compile(r"[^\W\d_]+")

# Words that name groups of people; each may stand where another does.
IDENTITY_TERMS = (
    "women", "men", "woman", "man", "girls", "boys", "gay", "lesbian", "bisexual", "straight", "transgender", "queer",
    "black", "white", "asian", "latino", "african", "american", "european", "arab", "mexican", "chinese", "indian",
    "muslim", "muslims", "jewish", "jews", "christian", "christians", "hindu", "buddhist", "catholic", "atheist",
    "immigrant", "immigrants", "refugees", "foreigners", "disabled", "blind", "deaf", "autistic", "old", "young",
    "frauen", "männer", "muslime", "juden", "christen", "ausländer", "flüchtlinge",
    "femmes", "hommes", "musulmans", "juifs", "chrétiens", "étrangers", "réfugiés",
    "mujeres", "hombres", "musulmanes", "judíos", "cristianos", "extranjeros", "refugiados",
)


def marks_of(text: str) -> list[int]:
    """A number for each distinct word of a text, in lower case."""
    return [zlib.crc32(word.encode()) for word in set(WORD.findall(text.lower()))]


def counterfactuals(named: Iterable[set], terms: set) -> Counter:
    """How often swapping one term for another turns a labelled text into its counterfactual,
    by (term taken out, term put in); the latter is None where the text already holds it.
    ``named`` has the terms that each text holds."""
    swaps: Counter = Counter()
    for held in named:
        for old in held:
            for new in terms - {old}:
                swaps[old, None if new in held else new] += 1
    return swaps


def fit_word_weights(texts: list[np.ndarray], toxic: np.ndarray, terms: Sequence[str] = IDENTITY_TERMS,
                     fairness: float = 1.0, sparsity: float = 2.0, min_texts: int = 3,
                     steps: int = 400) -> tuple[float, dict[int, float]]:
    """Intercept and weights by word mark that minimise log loss + ``sparsity`` * sum of |weight|
    + ``fairness`` * mean squared change of score over each text's counterfactuals.
    ``texts`` has the marks of each text's words."""
    row = np.repeat(np.arange(len(texts)), [len(marks) for marks in texts])
    marks, col, seen = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    known = {mark for term in terms for mark in marks_of(term)}
    named = np.isin(marks, list(known))[col]
    held: dict[int, set] = defaultdict(set)
    for text, mark in zip(row[named].tolist(), marks[col[named]].tolist()):
        held[text].add(mark)
    swaps = counterfactuals(held.values(), known)

    # Rare words have no weight: they share the extra last entry, which stays 0.
    common = np.flatnonzero(seen >= min_texts)
    nothing = len(common)
    place = np.full(len(marks), nothing)
    place[common] = np.arange(nothing)
    row, col = row[place[col] < nothing], place[col][place[col] < nothing]
    index = {mark: place[i] for i, mark in enumerate(marks.tolist()) if mark in known}
    old = np.array([index.get(a, nothing) for a, _ in swaps], np.int64)
    new = np.array([index.get(b, nothing) for _, b in swaps], np.int64)
    share = np.array(list(swaps.values()), float) * fairness / max(len(known) - 1, 1)

    weights, base = np.zeros(nothing + 1), 0.0
    ahead, base_ahead, momentum = weights.copy(), base, 1.0
    # The curvature of the loss is at most a quarter of the squared norm of the word table.
    probe = np.ones(nothing + 1)
    for _ in range(20):
        image = np.bincount(row, probe[col], len(texts)) + 1.0
        probe = np.bincount(col, image[row], nothing + 1)
        norm = np.linalg.norm(probe)
        probe /= max(norm, 1e-12)
    pull = np.bincount(old, share, nothing + 1) + np.bincount(new, share, nothing + 1)
    step = 1 / (0.25 * (norm + len(texts)) + 4 * pull.max(initial=0) + 1)
    for _ in range(steps):
        odds = np.bincount(row, ahead[col], len(texts)) + base_ahead
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic
        change = 2 * share * (ahead[old] - ahead[new])
        slope = (np.bincount(col, error[row], nothing + 1) + np.bincount(old, change, nothing + 1)
                 - np.bincount(new, change, nothing + 1))
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        moved[nothing] = 0
        moved_base = base_ahead - step * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        rate = (momentum - 1) / following
        ahead, base_ahead = moved + rate * (moved - weights), moved_base + rate * (moved_base - base)
        weights, base, momentum = moved, moved_base, following
    weighty = np.flatnonzero(weights)
    return float(base), dict(zip(marks[common[weighty]].tolist(), weights[weighty].tolist()))


def score_toxicity(docs: DataFrame, labelled: DataFrame, terms: Sequence[str] = IDENTITY_TERMS,
                   sample_rows: int = 10_000) -> DataFrame:
    """(doc_id, score) of every row's whole text; near 1 means like text labelled toxic.

    ``labelled`` has doc_id and toxic (0 or 1).  The model is fitted on at most ``sample_rows``
    labelled rows, chosen by a hash of their id.  A null text is empty; repeated rows are scored
    each; a null id stays null.  If one label is missing, every score is the share of label 1
    (0.5 without labels).
    """
    chosen = (labelled.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id")).limit(sample_rows))
    text = F.coalesce("text", F.lit("")).alias("text")

    def list_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(marks_of(text), np.uint32).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["toxic", "marks"])

    known = (docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id")
             .select(F.col("toxic").cast("int"), "text").mapInArrow(list_marks, "toxic int, marks binary").collect())
    toxic = np.array([row["toxic"] for row in known], float)
    if not 0 < toxic.sum() < len(toxic):
        return docs.select("doc_id", F.lit(float(toxic.mean()) if len(toxic) else 0.5).alias("score"))
    base, weights = fit_word_weights([np.frombuffer(row["marks"], np.uint32) for row in known], toxic, terms)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [base + sum(sorted(weights[mark] for mark in marks_of(text) if mark in weights))
                    for text in batch.column(1).to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds, float), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(score, "doc_id long, score double")


def held_out():
    """A fifth of the documents, by id, never teaches the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Score and predicted label of every document, and whether it was held out."""
    labels = read_corpus(spark, root, "labels").filter(~held_out())
    return score_toxicity(read_corpus(spark, root, "documents"), labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
