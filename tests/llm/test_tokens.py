"""Token counts and packing against the tokenizers library and by round trip."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import packing, tokens

SCHEMA = "doc_id long, text string, n_tokens string, length int"
TEXTS = ["", None, " ", "Hello world, it's 12 o'clock", "a<|endoftext|>b", "x²½ Ⅷ _under_ score__",
         "tabs\t\tand  double  spaces \n\n end ", "naïve café ¿qué? 你好 🙂 \x1c odd", "word " * 3000,
         "Trailing   ", "ἀρχή   non breaking", "word " * 3000, "don'T can't 'll 've _'s", "_a_1-2"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "old", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (3, TEXTS[3], None, None), (None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokens.vocabulary_path())


def library_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_counts_match_the_library(docs, library):
    for entries in (100_000, 2):
        for row in tokens.count_tokens(docs, tokens.vocabulary_path(), entries).collect():
            assert row.n_tokens == len(library_ids(library, row.text)), row.text


def test_slices_change_nothing(library, monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_CHARS", 5)
    own = tokens.Codec(open(tokens.vocabulary_path(), encoding="utf-8").read())
    for text in TEXTS:
        assert own.ids(text or "").tolist() == library_ids(library, text)


def test_every_common_character_splits_as_in_the_library(library):
    import re
    for code in range(0x10000):
        char = chr(code)
        if 0xD800 <= code < 0xE000 or re.match(tokens.RARE, char):
            continue
        text = f"a{char}1 {char}b {char}{char}  {char}. {char} 2{char}"
        want = [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]
        assert tokens.PLAIN_SPLIT.findall(text) == want, hex(code)


@pytest.mark.parametrize("rows_per_bucket", [3, 250_000])
def test_packing_round_trip(docs, library, rows_per_bucket):
    rows = packing.pack_documents(docs, tokens.vocabulary_path(), capacity=64,
                                  rows_per_bucket=rows_per_bucket).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        whole[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(library_ids(library, r.text)) + 1 for r in docs.collect())
    for doc_id, pieces in whole.items():
        if doc_id in (3, None):
            continue
        ids = np.array([*library_ids(library, TEXTS[doc_id]), 0], "<u4")
        at = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert sorted(sequences) == list(range(len(sequences)))


def test_little_padding():
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(5.5, 1, 50_000).astype(int) + 1, 1024)
    histogram = dict(zip(*map(list, np.unique(lengths, return_counts=True))))
    packs = packing.shortest_pack_first(histogram, 1024)
    assert sum(n * sum(p) for n, p in packs) == lengths.sum()
    assert all(sum(p) <= 1024 for _, p in packs)
    assert lengths.sum() / (1024 * sum(n for n, _ in packs)) > 0.98


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert tokens.count_tokens(empty, tokens.vocabulary_path()).count() == 0
    assert packing.pack_documents(empty, tokens.vocabulary_path()).count() == 0
