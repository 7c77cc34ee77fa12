"""Groups of near copies against all pairs of shingle sets, on made-up texts."""

import random
from itertools import combinations

import pyarrow as pa

from lendlake.llm import near_duplicates as near
from lendlake.llm.near_duplicates import keep_one_of_each, near_duplicate_groups

SCHEMA = "doc_id long, text string, group_id string"


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    group = {doc_id: doc_id for doc_id, _ in rows}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    sets = {doc_id: shingles(text) for doc_id, text in rows}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            group[y] = x
    return {doc_id: top(doc_id) for doc_id in group}


def made_up_documents():
    pick = random.Random(11)
    words = [f"w{k}" for k in range(400)]
    shared = pick.choices(words, k=60)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "short text"), (5, "short text"), (6, "short  text"), (7, "other text")]
    for base in range(60):
        text = pick.choices(words, k=pick.randint(30, 200)) + (shared if base % 3 == 0 else [])
        for copy in range(pick.choice((1, 1, 2, 40 if base == 0 else 3))):
            own = list(text)
            for _ in range(copy % 4):
                own[pick.randrange(len(own))] = "changed"
            rows.append((len(rows) + 10, " ".join(own)))
    pick.shuffle(rows)
    return rows


def test_groups_match_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = {r.doc_id: (r.group_id, r.group_size) for r in near_duplicate_groups(docs).collect()}
    want = expected(rows)
    sizes = {g: list(want.values()).count(g) for g in want.values()}
    assert got == {d: (g, sizes[g]) for d, g in want.items()}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_near_copies_meet_in_a_large_family_around_one_passage(spark):
    rows = []
    for family in range(4):
        passage = [f"f{family}p{k}" for k in range(500)]
        for own in [100] * 250 + [55] * 2:
            rows.append((len(rows), " ".join(passage + [f"d{len(rows)}w{k}" for k in range(own)])))
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(8)
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    near = {252 * family + 251: 252 * family + 250 for family in range(4)}
    assert groups == {doc_id: near.get(doc_id, doc_id) for doc_id, _ in rows}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text, None), (1, text, None), (2, text, None), (None, text, None)], SCHEMA)
    got = [tuple(r) for r in near_duplicate_groups(docs).orderBy("doc_id").collect()]
    assert got == [(1, 1, 2), (2, 1, 2)]
    assert sorted(r.doc_id or 0 for r in keep_one_of_each(docs).collect()) == [0, 1]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_a_repeated_passage_does_not_part_copies():
    # Pairs made up for this test: the same words, but one text says a fifth of them 400 times.
    pick, together = random.Random(8), 0
    for _ in range(300):
        words = pick.choices([f"w{k}" for k in range(5000)], k=100)
        texts = pa.array([" ".join(words[:20] * 400 + words[20:]), " ".join(words)])
        shingles, owner, times = near.weighted_shingles(texts)
        marks = near.prob_minhash(shingles, owner, near.weight(times), 2, near.BANDS * near.ROWS)
        one, other = near.band_keys(marks, near.BANDS, near.ROWS)
        together += bool(set(one.tolist()) & set(other.tolist()))
    assert together >= 297
