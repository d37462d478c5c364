"""Repeated bytes and words against brute force over every window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import repeats, suffix_arrays, suffix_trees

SCHEMA = "doc_id long, text string, key string, run int"


def made_up_texts(seed: int) -> list[tuple]:
    """Random prose with shared passages, copies, periodic text and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 5)))
    prose = lambda n: [word() for _ in range(n)]
    passages = [prose(rng.randint(20, 90)) for _ in range(4)]
    texts = []
    for _ in range(40):
        parts = prose(rng.randint(0, 80))
        if rng.random() < 0.6:
            parts += rng.choice(passages) + prose(rng.randint(0, 40))
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    texts += [texts[3], texts[3], "", None, " ", "x" * 900, "ab " * 300, "y " * 5000, "é" * 150]
    edited = texts[3].split()
    edited[len(edited) // 2:len(edited) // 2 + 1] = ["changed"]
    texts.append(" ".join(edited))
    rows = [(i, t, "extra", None) for i, t in enumerate(texts)]
    return rows + [(3, texts[3], None, 1), (3, "another text", None, 1), (None, texts[5], None, 2)]


def brute_force(tokens: list, length: int) -> list[list[bool]]:
    seen = Counter(tuple(t[i:i + length]) if isinstance(t, list) else t[i:i + length]
                   for t in tokens for i in range(len(t) - length + 1))
    out = []
    for t in tokens:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[tuple(t[i:i + length]) if isinstance(t, list) else t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        out.append(gone)
    return out


@pytest.mark.parametrize("seed,shard_runs", [(1, 20_000), (2, 2)])
def test_repeated_bytes(spark, monkeypatch, seed, shard_runs):
    split_shards(monkeypatch, suffix_arrays, shard_runs)
    rows = made_up_texts(seed)
    got = suffix_arrays.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    data = [(r[1] or "").encode() for r in rows]
    want = Counter((r[0], len(d), bytes(b for b, x in zip(d, gone) if not x))
                   for r, d, gone in zip(rows, data, brute_force(data, 200)))
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == want
    assert all(sum(x.last - x.first for x in r.removed) == r.n_bytes - len(r.kept) for r in got)


@pytest.mark.parametrize("seed,shard_runs", [(3, 20_000), (4, 2)])
def test_repeated_words(spark, monkeypatch, seed, shard_runs):
    split_shards(monkeypatch, suffix_trees, shard_runs)
    rows = made_up_texts(seed)
    got = suffix_trees.remove_repeated_words(spark.createDataFrame(rows, SCHEMA)).collect()
    data = [(r[1] or "").encode().split() for r in rows]
    want = Counter((r[0], len(d), sum(gone), b" ".join(w for w, x in zip(d, gone) if not x).decode())
                   for r, d, gone in zip(rows, data, brute_force(data, 35)))
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == want


def split_shards(monkeypatch, module, shard_runs):
    """Let one key hold few runs per shard, so small data take the path of hot keys."""
    monkeypatch.setattr(module, "repeated_windows",
                        lambda *a: repeats.repeated_windows(*a, shard_runs=shard_runs))


def test_text_with_a_short_period_makes_few_runs(spark):
    texts = ["y " * 5000, "Is it so. " * 400, "x" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = repeats.list_runs(docs, lambda data, starts: (data, starts), 200, 64).collect()
    assert len(runs) < 20
    for i, text in enumerate(texts):
        assert sum(r.size * r.times for r in runs if r.doc_id == i) == len(text) - 199


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert suffix_arrays.remove_repeated_bytes(empty).count() == 0
    assert suffix_trees.remove_repeated_words(empty).count() == 0


def test_suffix_order_is_lexicographic():
    text = np.frombuffer(b"banana bandana banana and ananas " * 3, np.uint8)
    order = suffix_arrays.suffix_order(suffix_arrays.octets(text), len(text))
    raw = text.tobytes()
    assert [i for i in order if i < len(raw)] == sorted(range(len(raw)), key=lambda i: raw[i:])


@pytest.mark.parametrize("seed", range(40))
def test_long_shared_passages(seed):
    """Pieces that share more bytes than their windows are sorted by, and differ after them."""
    rng = random.Random(seed)
    letters = lambda n: bytes(rng.choice(b"ab") for _ in range(n))
    passages = [letters(rng.randint(260, 600)) for _ in range(6)]
    pieces = [letters(rng.randint(0, 40)) + rng.choice(passages)[rng.randint(0, 60):] + letters(rng.randint(0, 40))
              for _ in range(30)]
    bounds = np.cumsum([0] + [len(p) for p in pieces])
    got = suffix_arrays.repeated_in_shard(
        None, None, np.diff(bounds) - 199, np.frombuffer(b"".join(pieces), np.uint8), bounds, 200)
    seen = Counter(p[i:i + 200] for p in pieces for i in range(len(p) - 199))
    want = [i + 200 <= len(p) and seen[p[i:i + 200]] > 1 for p in pieces for i in range(len(p))]
    assert got.tolist() == want


def test_report_digests(spark, tmp_path):
    spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in suffix_arrays.repeated_byte_report(spark, str(tmp_path)).collect()}
    assert rows[1].kept_sha256 == hashlib.sha256(b"one two").hexdigest()
    assert (rows[2].n_bytes, rows[2].n_removed, rows[2].n_spans) == (0, 0, 0)
    rows = {r.doc_id: r for r in suffix_trees.repeated_word_report(spark, str(tmp_path)).collect()}
    assert (rows[1].n_words, rows[1].n_removed) == (2, 0)
    assert rows[2].kept_sha256 == hashlib.sha256(b"").hexdigest()
