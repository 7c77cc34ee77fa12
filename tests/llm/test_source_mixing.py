"""Targets against sharing the excess step by step, and budgets met, on made-up documents."""

import random

import pytest

from lendlake.llm.source_mixing import mixed, repeated_documents


def shared(sizes):
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, free, total = {}, set(sizes), sum(sizes.values())
    while free:
        left = total - sum(target.values())
        unit = left / sum(weight[s] for s in free)
        over = [s for s in free if unit * weight[s] > 3 * sizes[s]]
        target |= {s: 3 * sizes[s] for s in over} if over else {s: unit * weight[s] for s in free}
        free -= set(over or free)
    return target


def made_up(spark, seed, sources):
    pick = random.Random(seed)
    rows = [(k, " ".join(["wort"] * pick.choice((0, 1, 5, 50))), pick.choice(sources), "x") for k in range(300)]
    rows += [(300, None, sources[0], "x"), (1, "wort " * 7, sources[-1], "x"), (None, "wort", sources[0], "x")]
    rows += [(900, "wort " * 4000, sources[0], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")


@pytest.mark.parametrize("seed,sources", [(1, ["a"] * 20 + ["B", "ä", "z", "", None]), (2, ["a"]), (3, ["q", "r"])])
def test_sources_meet_their_targets(spark, seed, sources):
    rows = mixed(made_up(spark, seed, sources)).collect()
    assert len(rows) == 304
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = shared(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 0.5 + 1e-6 for s in want)
    assert sorted(map(str, rows)) == sorted(map(str, mixed(made_up(spark, seed, sources)).collect()))


def test_documents_repeat_as_often_as_taken(spark):
    docs = made_up(spark, 4, ["a", "a", "a", "b", "c"])
    times = {}
    for r in mixed(docs).where("doc_id between 2 and 299 and size > 0").collect():
        times[r.doc_id] = int(r.taken / r.size + 0.5)
    result = repeated_documents(docs)
    assert result.columns == docs.columns
    got = [r.doc_id for r in result.where("doc_id between 2 and 299").collect()]
    assert {d: got.count(d) for d in times} == times
    assert mixed(docs.limit(0)).count() == repeated_documents(docs.limit(0)).count() == 0


def test_rows_with_missing_or_repeated_ids_are_taken_one_by_one(spark):
    rows = [(None, "one two", "a", "x"), (None, "three", "a", "x"), (5, "four", "a", "x"), (5, "four", "a", "x"),
            (5, "five six", "a", "y"), (6, "seven", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row string")
    assert sorted(map(str, map(tuple, repeated_documents(docs).collect()))) == sorted(map(str, rows))
