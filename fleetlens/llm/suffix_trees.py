"""Removal of word sequences that a corpus repeats, by partitioned suffix trees.

Filing every suffix under its first words would ship each word of the corpus many times.
So only some suffixes are filed under their first ten words: in each window, the one whose
first ten words hash lowest.  The windows around it travel with it as one run; ``repeats``
explains how.  Each partition grows its subtree level by level: the nodes at a depth are the
word sequences of that length with at least two places.  Nodes at the window length or deeper
are the repeats.  In a partition that one task should not hold, suffixes are filed under their
whole window instead, where counting decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.repeats import covered, repeated_windows
from fleetlens.llm.texts import given_id, keyed_texts, read_corpus, words


def deep_nodes(key, shard, size, tokens, bounds, length: int) -> np.ndarray:
    """Mark the suffixes below a node of string depth ``length``.

    A node of depth d + s is a pair of nodes, d deep at a place and d deep s words on.
    Places that are alone below their node are leaves and leave the search."""
    place, depth = np.arange(len(tokens)), 1
    node = np.unique(tokens, return_inverse=True)[1].astype(np.int64)
    alive = np.ones(len(tokens), bool)
    while depth < length and len(place):
        step = min(depth, length - depth)
        place = place[place + step < len(tokens)]
        place = place[alive[place + step]]
        _, name, count = np.unique((node[place] << 32) | node[place + step],
                                   return_inverse=True, return_counts=True)
        inner = count[name] > 1
        place = place[inner]
        alive[:] = False
        alive[place] = True
        node[place] = name[inner]
        depth += step
    # Places near the end of a piece only served the levels above.
    row = np.searchsorted(bounds, place, "right") - 1
    place = place[place - bounds[row] < size[row]]
    _, name, count = np.unique(node[place], return_inverse=True, return_counts=True)
    repeated = np.zeros(len(tokens), bool)
    repeated[place[count[name] > 1]] = True
    return repeated


def lengthen_prefix(windows: DataFrame) -> DataFrame:
    """Split partitions: file each suffix under its whole window and count."""
    nodes = windows.groupBy("key", "window").agg(F.count("*").alias("places")).filter("places > 1")
    return windows.join(nodes, ["key", "window"])


def remove_repeated_words(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove each word covered by a window of ``length`` words whose sequence also starts
    anywhere else in ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Words are runs of characters other than ASCII white space, compared as they are.
    Returns per row doc_id, n_words, n_removed and kept (the other words, joined by one
    space).  A null or blank text has no words; rows that repeat an id count as places of
    their own; a null id stays null.
    """
    found = repeated_windows(docs, "repeated-words", words, length, 10, np.uint32,
                             lambda *shard: deep_nodes(*shard, length), lengthen_prefix)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, parts in zip(batch.column(1), batch.column(2)):
                every = text.as_buffer().to_pybytes().split()
                total.append(len(every))
                for first, last in reversed(covered(parts.as_py(), length)):
                    del every[first:last]
                removed.append(total[-1] - len(every))
                kept.append(b" ".join(every))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return (keyed_texts(docs).join(found, ["doc_id", "text_key"], "left")
            .select(given_id(), "text", "spans")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def repeated_word_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what removing repeated windows of 35 words takes and leaves."""
    return remove_repeated_words(read_corpus(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
