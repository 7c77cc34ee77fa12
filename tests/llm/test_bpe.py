"""Encoding against the tokenizers library, on made-up texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from lendlake.llm import bpe

ODD = [None, "", " \t\n", "It's the cats' 12345 — don't!?", "x<|endoftext|>Y", "<|ENDOFTEXT|>", "ΣΑΣ ǅ ſ ½ ²",
       "é é", "日本語 가나다 🙂🙂", "a\x1cb\x1f", "A\u0085b c d", "ab" * 5000, "the the the"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


def expected(library, texts):
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_odd_texts_match_the_library(library):
    assert bpe.vocabulary().encode(ODD).to_pylist() == expected(library, ODD)


@pytest.mark.parametrize("letters", ["ab", "the ands", "aA1!'s ", "!?.-", "éèñ가中Σσ", "'st'rev mld"])
def test_random_texts_match_the_library(library, letters):
    pick = random.Random(5)
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 40))) for _ in range(2000)]
    assert bpe.vocabulary().encode(texts).to_pylist() == expected(library, texts)


def test_forgetting_words_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_CHUNKS", 3)
    for _ in range(3):
        assert bpe.vocabulary().encode(ODD).to_pylist() == expected(library, ODD)


def test_tables_round_trip(spark, library):
    rows = [(k, text, "other") for k, text in enumerate(ODD)] + [(0, "again", "x"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    ids = bpe.encoded(docs)
    for result in (bpe.decoded(ids), bpe.encoded(docs, with_decoded=True)):
        got = sorted(((r.doc_id is None, r.doc_id, r.ids, r.text) for r in result.collect()), key=str)
        want = sorted(((d is None, d, i, library.decode(i, skip_special_tokens=False))
                       for (d, _, _), i in zip(rows, expected(library, [t for _, t, _ in rows]))), key=str)
        assert got == want
    assert bpe.encoded(docs.limit(0)).count() == 0


def test_every_character_matches_the_library(library):
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(letters), 50_000):
        texts = [f"a{c}b {c}1" for c in letters[start:start + 50_000]]
        got, want = bpe.vocabulary().encode(texts).to_pylist(), expected(library, texts)
        assert [t for t, a, b in zip(texts, got, want) if a != b] == []


def test_combining_marks_match_the_library(library):
    pick = random.Random(9)
    marks = [chr(c) for c in [*range(0x300, 0x370), *range(0x897, 0x8A0), *range(0x1AB0, 0x1AD0), 0x5B0, 0x11930, 0x3099]]
    texts = ["".join(pick.choice("aEσΩиİ가か\U00011935ק") + "".join(pick.choices(marks, k=3)) for _ in range(4)) for _ in range(5000)]
    assert bpe.vocabulary().encode(texts).to_pylist() == expected(library, texts)
