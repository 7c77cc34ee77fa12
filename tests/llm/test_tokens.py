"""Length totals and packed rows against the encoder itself, on made-up texts."""

import random

import numpy as np

from lendlake.llm import packing, token_lengths
from lendlake.llm.rank_files import encode, encoder

TEXTS = [None, "", "a", "one two three " * 900, "日本語 🙂"] + [" ".join(["word"] * k) for k in range(1, 60)] * 2


def table(spark, texts=TEXTS):
    return spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")


def test_totals_at_any_limit(spark):
    lengths = [len(encoder().encode_ordinary(t or "")) for t in TEXTS]
    totals = token_lengths.context_totals(token_lengths.length_histogram(table(spark))).cache()
    for r in totals.collect():
        assert r.n_docs == lengths.count(r.n_tokens)
        assert r.docs_longer == sum(n > r.n_tokens for n in lengths)
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths)
    limits = [0, 3, 100, 5000]
    got = {r.context_limit: (r.docs_cut, r.tokens_kept) for r in token_lengths.at_limits(totals, limits).collect()}
    assert got == {m: (sum(n > m for n in lengths), sum(min(n, m) for n in lengths)) for m in limits}
    (half,) = token_lengths.quantiles(totals, [0.5]).collect()
    assert half.n_tokens == sorted(lengths)[(len(lengths) - 1) // 2]
    assert token_lengths.context_totals(token_lengths.length_histogram(table(spark).limit(0))).count() == 0


def test_pieces_go_to_the_tightest_row():
    pick = random.Random(3)
    for _ in range(200):
        context = pick.randint(1, 40)
        lengths = [pick.randint(1, context) for _ in range(pick.randint(0, 60))]
        loads = []
        for length in sorted(lengths, reverse=True):
            fits = [k for k, load in enumerate(loads) if load + length <= context]
            if fits:
                loads[max(fits, key=loads.__getitem__)] += length
            else:
                loads.append(length)
        rows = packing.best_fit(lengths, context)
        assert sorted(sum(lengths[k] for k in row) for row in rows) == sorted(loads)
        assert sorted(sum(rows, [])) == list(range(len(lengths)))


def test_packed_rows_hold_every_token(spark):
    pieces = {}
    for row in packing.packed(table(spark), context=64).collect():
        ids, positions = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == 64 and row.cu_seqlens[0] == 0
        for k, place in enumerate(zip(row.doc_ids, row.doc_starts)):
            a, b = row.cu_seqlens[k:k + 2]
            pieces[place] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
        assert (ids[row.cu_seqlens[-1]:] == packing.PADDING).all()
    for doc_id, text in enumerate(TEXTS):
        own = [pieces[place] for place in sorted(pieces) if place[0] == doc_id]
        assert sum(own, []) == encoder().encode_ordinary(text or "")
    assert packing.packed(table(spark).limit(0)).count() == 0


def test_long_runs_of_blanks():
    for run in (" " * 70_000, "\n" * 70_001, "\t \u3000\n" * 20_000, "\r\n" * 40_000):
        for text in (run, f"word{run}word", f"{run}\x1fword", f"a{run}b c{run}", f"x{run}7{run[:65_000]}!"):
            assert encode(text) == encoder().encode_ordinary(text)
    for blank in " \n":
        text = f"one{blank * 3_000_000}two"
        assert encoder().decode(encode(text)) == text
    assert encoder().decode(encode("x" * 3_000_000)) == "x" * 3_000_000
