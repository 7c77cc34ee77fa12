"""Measurements against a plain Python count, and policies over failure bits, on made-up texts."""

import random
import re
from collections import Counter

from lendlake.llm import quality_rules as rules

PROSE = " ".join(f"word{k}" for k in range(40))
TEXTS = [None, "", " \t\n", "a", PROSE, PROSE + " " + PROSE, "x " * 30, "\n".join([PROSE[:50]] * 4),
         " ".join(f"*w{k}#" for k in range(30)), PROSE.upper(), "\x0b".join("abcdefghij" * 3), "é🙂 " * 25]


def measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def table(spark, texts):
    return spark.createDataFrame([(k, t, "own", -1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, failures string, n_words int")


def test_measurements_match_a_plain_count(spark):
    pick = random.Random(2)
    texts = TEXTS + ["".join(pick.choices(["a ", "b ", "c\n", "d# "], k=pick.randint(0, 60))) for _ in range(300)]
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in rules.rule_ledger(table(spark, texts)).collect()}
    assert got == {k: measure(t) for k, t in enumerate(texts)}


def test_policies_and_ablations(spark):
    docs = table(spark, TEXTS + [PROSE])
    kept = rules.passing(docs)
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {PROSE}
    ledger = rules.rule_ledger(docs)
    report = {r.rule: (r.failed, r.only_this) for r in rules.ablations(ledger).collect()}
    masks = [r.failures for r in ledger.collect()]
    for k, rule in enumerate(rules.RULES):
        assert report[rule] == (sum(m >> k & 1 for m in masks), sum(m == 1 << k for m in masks))
    assert rules.passing(docs.limit(0)).count() == 0
