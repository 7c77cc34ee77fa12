"""The whole pipeline over a few made-up documents."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    pick = random.Random(6)
    prose = [" ".join(f"w{pick.randrange(500)}" for _ in range(60)) for _ in range(20)]
    texts = prose + [prose[0], prose[1] + " more", None, "", "too short"]
    docs = spark.createDataFrame([(k, t, "en", f"s{k % 2}", len(t or "")) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} <= set(range(20)) and len(rows) >= 18
    assert all(len(r.ids) == len(r.text.split(" ")) for r in rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns


def test_rows_with_missing_or_repeated_ids_count_by_themselves(spark, tmp_path):
    # All texts are made up for this test; two different ones share an id, and some rows have none.
    pick = random.Random(7)
    prose = [" ".join(f"w{pick.randrange(500)}" for _ in range(60)) for _ in range(5)]
    ids = [7, 7, None, None, 8]
    rows = [(k, t, "en", "s", len(t), 1, "x") for k, t in zip(ids + [9, None], prose + [prose[0], prose[4]])]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row int, group_id string"
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "group_id"]
    want = [*zip(ids, prose), (None, prose[4])]
    assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == sorted((str(k), t) for k, t in want)
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    assert len({r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}) == len(prose)


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
