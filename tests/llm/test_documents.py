"""Near duplicates and benchmark leaks against brute force over full sets."""

import random
import re

import pytest

from fleetlens.llm import decontamination, near_duplicates

SCHEMA = "doc_id long, text string, component string, words int, node long"


def shingle_set(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def brute_force(rows, size):
    sets = [shingle_set(r[1], size) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    least = {}
    for row, g in zip(rows, group):
        if row[0] is not None:
            least[g] = min(least.get(g, row[0]), row[0])
    return sorted(((r[0], len(s), least.get(g) if s else r[0]) for r, s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("leaf_size,size", [(4000, 4), (8, 5)])
def test_near_duplicates(spark, leaf_size, size):
    """Chains of edits of made-up texts, copies, and texts that share one long passage."""
    rng = random.Random(leaf_size)
    prose = lambda n: [rng.choice("ABCDEfghijklmnop") + str(rng.randint(0, 99)) for _ in range(n)]
    passage, rows = prose(60), []
    for start in range(12):
        text = prose(rng.choice([3, 40, 200]))
        for _ in range(8):
            rows.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = "edit"
    rows += [" ".join(passage + prose(40)) for _ in range(30)] + [rows[0].upper(), rows[0], "", None, " ", "one", "ONE"]
    rows = [(i * 3 + 5, t, "x", None, 1) for i, t in enumerate(rows)]
    rng.shuffle(rows)
    rows += [rows[0], (None, rows[1][1], None, None, None)]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, SCHEMA), size, leaf_size=leaf_size).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == brute_force(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_among_texts_with_one_passage(spark, monkeypatch):
    """Pairs just similar enough, whose texts mostly consist of a passage that all texts hold.
    With few trees, small data lose links in large nodes as surely as large data do."""
    monkeypatch.setattr(near_duplicates, "TREES", 3)
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    passage, texts = prose(160), []
    for i in range(100):
        own = prose(24)
        texts.append(passage + own)
        if i % 5 == 0:
            texts.append(passage + own[:6] + prose(18))
    rows = [(i, " ".join(t), "x", None, 1) for i, t in enumerate(texts)]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, leaf_size=50).collect()
    want = brute_force(rows, 4)
    assert len({r[2] for r in want}) == 100
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == want


def test_leaks(spark):
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randint(0, 500)}" for _ in range(n)]
    items = [(i, " ".join(prose(rng.choice([1, 2, 3, 4, 5, 12, 33, 60]))), "x") for i in range(40)] + [(99, None, ""), (98, "", ""), (None, "nobody numbered this", "")]
    docs = []
    for i in range(120):
        text = prose(rng.randint(0, 150))
        if i % 2:
            part = rng.choice(items[:40])[1].split()
            part[rng.randrange(len(part))] = "changed" if i % 3 else part[0].upper()
            text[len(text) // 2:len(text) // 2] = part
        docs.append((i, ", ".join(text), "", None, 1))
    docs += [(200, None, "", 1, 1), (201, "", "", 1, 1), (202, items[7][1] * 300, None, 1, 1), docs[1],
             (None, "Here, NOBODY numbered this!", "", 1, 1)]
    words = lambda text: re.findall(r"[a-z0-9]+", (text or "").lower())
    sets = lambda text, n: {tuple(words(text)[i:i + n]) for i in range(len(words(text)) - n + 1)}
    inside = {n: {d[0]: sets(d[1], n) for d in docs} for n in range(1, 6)}
    want = {(d, i[0], len(s), len(s & own)) for i in items if (n := min(len(words(i[1])), 5))
            for s in [sets(i[1], n)] for d, own in inside[n].items() if 10 * len(s & own) >= 8 * len(s)}
    assert (None, None, 1, 1) in want
    got = decontamination.find_leaks(spark.createDataFrame(docs, SCHEMA),
                                     spark.createDataFrame(items, "item_id long, text string, doc_id string"))
    assert want and {tuple(r)[:4] for r in got.collect()} == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.find_near_duplicates(empty).count() == 0
    assert decontamination.find_leaks(empty, items).count() == 0
