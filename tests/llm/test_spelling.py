"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from fleetlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: dict[str, int]) -> set[tuple]:
    forms, rows = {}, {}
    for word, n in words.items():
        near = sorted((-words[w], w) for w in words if one_edit(w, word))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        forms[word] = form
        rows[word] = (form, n, len(near), words.get(form))
    out = set()
    for word, (form, n, n_near, form_n) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, form, root, n, n_near, form_n))
    return out


def made_up_words(seed: int) -> dict[str, int]:
    rng = random.Random(seed)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(300)}
    words |= {"a" * n for n in range(5, 12)} | {"ab" * 700, "ab" * 350 + "b" + "ab" * 350, "ab" * 699 + "b"}
    return {w: rng.choice([3, 4, 7, 8, 16, 40, 90]) for w in sorted(words)}


@pytest.mark.parametrize("file_limit", [50_000, 3])
def test_every_pair_is_found(spark, file_limit):
    words = made_up_words(file_limit)
    rows = [(w, n, "x") for w, n in words.items()] + [(None, 5, "x"), (min(words), 1, "y")]
    got = spelling.group_spellings(spark.createDataFrame(rows, "word string, n int, near string"), file_limit=file_limit)
    assert Counter(map(tuple, got.collect())) == Counter(expected(words))


def test_the_automaton_is_minimal():
    automaton = spelling.Acceptor(sorted(["tap", "taps", "top", "tops"]))
    assert len(automaton.arcs) == 5  # after t, after ta or to, after p, and the end
    assert sorted(spelling.near_pairs(["tap", "taps", "top", "tops", "tap"])) == [
        ("tap", "taps"), ("tap", "top"), ("taps", "tops"), ("top", "tops")]


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Étude étude ÉTUDE, naïve-Naïve NAïVE x_Tests", 1), (2, None, 1), (3, "", 1),
                                  (None, "tests\ntests" + " filler" * 300_000, 1)], "doc_id long, text string, n int")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {
        ("naïve", 3), ("tests", 3), ("filler", 300_000)}
    assert spelling.group_spellings(spelling.count_words(docs.limit(0))).count() == 0
