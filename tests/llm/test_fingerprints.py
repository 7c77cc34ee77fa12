"""Estimates from fingerprints against the shares they estimate, on made-up texts."""

import random

import pyarrow as pa
import pytest

from lendlake.llm import fingerprints as prints


def grams(text):
    data = text.encode()
    return {data[k:k + 16] for k in range(len(data) - 15)}


def test_estimates_are_close():
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(3000)]
    long = " ".join(pick.choices(words, k=6000))
    part, other = long[:9000], " ".join(pick.choices(words, k=900))
    texts = [long, part, other, part + other, long[:200], "", None, "ab", long]
    marks = prints.fingerprints(pa.array(texts))
    assert marks[0] == marks[8] and marks[5] == marks[6]
    for a in range(4):
        for b in range(5):
            want = len(grams(texts[a]) & grams(texts[b])) / len(grams(texts[a]))
            assert prints.containment(marks[a], marks[b]) == pytest.approx(want, abs=0.08)
    assert prints.containment(prints.merged(marks[1], marks[2]), marks[3]) == 1
    assert prints.likeness(marks[4], marks[0]) == 1 and prints.likeness(marks[5], marks[0]) == 0
    assert prints.likeness(marks[5], marks[6]) == 1 and prints.likeness(marks[7], marks[2]) == 0


def test_columns_are_replaced_in_place(spark):
    rows = spark.createDataFrame([(1, "same", "same", 5), (1, None, "", 5)], "doc_id long, a string, b string, c int")
    got = prints.with_fingerprints(rows, ["a", "b"])
    assert got.columns == rows.columns and all(r.a == r.b and r.c == 5 for r in got.collect())
    assert prints.with_fingerprints(rows.limit(0), ["a"]).count() == 0
