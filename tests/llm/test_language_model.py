"""The language model against a plain version with dictionaries, on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lendlake.llm import language_model as lm
from lendlake.llm.ngram_trie import DISCOUNT, EliasFano


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [""]


def plain_scores(rows):
    """Single-word and three-word scores of (text, held out) rows by counting."""
    training = [tokens(text) for text, held in rows if not held]
    counts = Counter(w for text in training for w in text)
    total = sum(counts.values()) + len(counts) + 1
    grams = Counter(gram for text in training for gram in zip([None, None, *text], [None, *text], text))
    before, after, later = Counter(), defaultdict(set), defaultdict(set)
    for a, b, c in grams:
        before[b, c] += 1
        after[b].add(c)
        later[a, b].add(c)
    sums, pairs = Counter(), Counter()
    for (a, b, c), n in grams.items():
        sums[a, b] += n
        pairs[b] += 1

    def p(a, b, c):
        value = (counts[c] + 1) / total
        if b in after:
            value = (max(before[b, c] - DISCOUNT, 0) + DISCOUNT * len(after[b]) * value) / pairs[b]
        if (a, b) in later:
            value = (max(grams[a, b, c] - DISCOUNT, 0) + DISCOUNT * len(later[a, b]) * value) / sums[a, b]
        return value

    for text, _ in rows:
        own = tokens(text)
        yield (len(own), sum(c in counts for c in own), sum(math.log10((counts[c] + 1) / total) for c in own),
               sum(math.log10(p(*gram)) for gram in zip([None, None, *own], [None, *own], own)))


def made_up_rows():
    pick = random.Random(3)
    words = [f"w{k}" for k in range(400)] + ["É", "中文", "The", "the", "a b"]
    lines = [" ".join(pick.choices(words, k=12)) for _ in range(40)]
    texts = ["\n".join(pick.choices(lines, k=pick.randrange(6))) + " " + " ".join(pick.choices(words, k=pick.randrange(30)))
             for _ in range(300)]
    texts += [None, "", " \t\n", "never-seen words", "x" * 100_000, "again and " * 20_000] + texts[:20]
    return [(text, k % 7 == 2) for k, text in enumerate(texts)]


def test_scores_equal_plain_counting(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, text, held, 1) for k, (text, held) in enumerate(rows)],
                                 "doc_id long, text string, held boolean, block int").repartition(5)
    for size in (None, 3000):  # once in the usual shards, once in many small ones
        if size:
            monkeypatch.setattr(lm, "WORD_SHARD_BYTES", 40 * size)
            monkeypatch.setattr(lm, "TRIE_SHARD_BYTES", 10 * size)
        got = {r.doc_id: r for r in lm.scored(docs, docs.held).collect()}
        assert len(got) == len(rows)
        training = sum(len(tokens(text)) for text, held in rows if not held)
        for k, (n, known, base, score) in enumerate(plain_scores(rows)):
            assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens, got[k].held_out) == (n, known, training, rows[k][1])
            assert got[k].base_score == pytest.approx(base)
            assert got[k].score == pytest.approx(score, abs=0.04 * n + 0.04)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (-5, None)], "doc_id long, text string")
    got = lm.scored(docs, docs.doc_id.isNotNull()).collect()
    assert sorted(str(r.doc_id) for r in got) == ["-5", "None", "None"]
    assert lm.scored(docs.limit(0), docs.doc_id.isNull()).count() == 0
    untrained = lm.scored(docs, docs.text.isNull() | docs.text.isNotNull()).collect()
    assert {r.score for r in untrained} == {0.0}


def test_numbers_are_found_where_they_stand():
    draw = np.random.default_rng(1)
    for n, top in ((0, 0), (1, 5), (64, 63), (1000, 10 ** 15), (5000, 6000), (50_000, 10 ** 9)):
        values = np.sort(draw.integers(0, top + 1, n))
        assert (EliasFano.of(values).get(np.arange(n)) == values).all()
        values = np.unique(values)
        asked = np.concatenate([values, values + 1, draw.integers(-5, top + 10, 1000)])
        places = {v: k for k, v in enumerate(values.tolist())}
        assert EliasFano.of(values).find(asked).tolist() == [places.get(v, -1) for v in asked.tolist()]
