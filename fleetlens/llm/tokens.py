"""Token ids and token counts of whole texts under a byte-level BPE vocabulary.

Results are those of the ``tokenizers`` library for the vocabulary file, special strings
inside texts included.  Plain texts take a faster path with the same result; texts with
rarer characters or special strings go to the library itself.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from fleetlens.llm.texts import read_corpus

BYTE_BPE = "byte_bpe_50k.json"

# How the vocabulary splits text before merging; the second form is the same for texts
# without the characters of RARE, and much faster.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PLAIN_SPLIT = re.compile(
    r" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
RARE = ("[^\t-\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-৳‐-⁞₠-₿"
        "ぁ-ヿ一-鿿가-힣]")
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
SLICE_CHARS = 1 << 20


def vocabulary_path(folder: str | None = None, name: str = BYTE_BPE) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Codec:
    """One vocabulary, loaded once per Python worker from its JSON text."""

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_padding()
        self.library.no_truncation()
        special = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.unusual = re.compile("|".join([RARE, *special]))
        letters = byte_letters()
        plain = self.library.get_vocab(with_added_tokens=False)
        ranks = {bytes(letters[c] for c in token): i for token, i in plain.items()
                 if all(c in letters for c in token) and f"{token}" not in special}
        self.fast = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if self.unusual.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        parts = [self.fast.encode_to_numpy(part, disallowed_special=()) for part in slices(text)]
        return np.concatenate(parts).astype("<u4", copy=False) if parts else np.empty(0, "<u4")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def slices(text: str) -> Iterator[str]:
    """Cut a long text where no token can cross: before a single space between words."""
    at = 0
    while at < len(text):
        cut = SAFE_CUT.search(text, at + SLICE_CHARS) if len(text) - at > SLICE_CHARS else None
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


class Lengths(dict):
    """Token counts of pre-tokens: the broadcast frequent ones, and behind them a cache for
    what else this worker meets, emptied when it grows past ``room``."""

    def __init__(self, known, count, room: int = 300_000):
        super().__init__(known)
        self.count, self.room, self.met = count, room, {}

    def __missing__(self, piece: str) -> int:
        n = self.met.get(piece)
        if n is None:
            if len(self.met) >= self.room:
                self.met.clear()
            n = self.met[piece] = self.count(piece)
        return n


def frequent_lengths(texts: DataFrame, vocabulary, entries: int, sample_rows: int) -> list[tuple]:
    """(pre-token, token count) of the most frequent pre-tokens in a sample of at most about
    ``sample_rows`` texts, counted where the texts are read.  It only decides what is looked up
    fast, never a result."""
    rows = texts.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, encode = Counter(), codec(vocabulary.value).fast.encode_ordinary
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for part in slices(text):
                    seen.update(PLAIN_SPLIT.findall(part))
        pieces = [p for p, _ in seen.most_common(entries) if not re.search(RARE, p)]
        yield pa.RecordBatch.from_pydict({"piece": pieces, "n": [len(encode(p)) for p in pieces],
                                          "seen": [seen[p] for p in pieces]})

    sample = texts.sample(min(1.0, sample_rows / max(rows, 1)), seed=7)
    counted = sample.mapInArrow(count, "piece string, n long, seen long").groupBy("piece", "n").agg(F.sum("seen").alias("seen"))
    return [tuple(r) for r in counted.orderBy(F.desc("seen"), "piece").limit(entries).select("piece", "n").collect()]


def count_tokens(docs: DataFrame, vocabulary_file: str, entries: int = 100_000,
                 sample_rows: int = 4_000) -> DataFrame:
    """Rows of ``docs`` with n_tokens, the tokens of the whole ``text`` (null: none).

    A map-side job without a shuffle: the lengths of frequent pre-tokens are broadcast
    (``entries`` bounds the table) and each worker caches those it encodes itself.  Rows
    and other columns pass through as they are; ``n_tokens`` replaces a column of that name.
    """
    context = docs.sparkSession.sparkContext
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = context.broadcast(file.read())
    docs = docs.drop("n_tokens")
    text = F.coalesce("text", F.lit(""))
    table = context.broadcast(frequent_lengths(docs.select(text), vocabulary, entries, sample_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary.value)
        length = Lengths(table.value, lambda p: len(own.fast.encode_ordinary(p))).__getitem__
        for batch in batches:
            counts = []
            for value in batch.column(batch.schema.get_field_index("text")):
                text = value.as_py() or ""
                counts.append(len(own.ids(text)) if own.unusual.search(text) else
                              sum(sum(map(length, PLAIN_SPLIT.findall(part))) for part in slices(text)))
            yield batch.append_column("n_tokens", pa.array(counts, pa.int64()))

    return docs.mapInArrow(count, StructType([*docs.schema, StructField("n_tokens", LongType())]))


def token_count_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None,
                       limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit``."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary_path(tokenizer_dir)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
