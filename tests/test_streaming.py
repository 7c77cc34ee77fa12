"""Streaming refresh equals the batch job, for any split into micro-batches and after a restart."""

import os

import pytest
from pyspark.sql import functions as F

from lendlake.plans.loans import observations
from lendlake.plans.origination import attributes
from lendlake.sources import sinks
from lendlake.sources.tables import read_table
from lendlake.streaming import post_changes, refresh
from support import sf_dir


def _split(spark, name, out_root, parts):
    """Write a table as ``parts`` files under ``out_root/<name>.parquet/``; return the file paths."""
    df = read_table(spark, sf_dir("0.001"), name)
    target = os.path.join(out_root, f"{name}.parquet")
    df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition(parts, "_p").drop("_p") \
        .write.parquet(target)
    return target


def _same(a, b):
    cols = a.columns
    assert sorted(map(repr, a.select(*cols).collect())) == sorted(map(repr, b.select(*cols).collect()))


def test_application_refresh_restart(spark, tmp_path):
    tables = str(tmp_path / "tables")
    target = _split(spark, "lapp_meta", tables, 4)
    files = sorted(f for f in os.listdir(target) if f.endswith(".parquet"))
    held = str(tmp_path / "held")
    os.makedirs(held)
    for f in files[2:]:
        os.rename(os.path.join(target, f), os.path.join(held, f))
    run = str(tmp_path / "run")
    refresh.refresh_applications(spark, tables, run)
    for f in files[2:]:
        os.rename(os.path.join(held, f), os.path.join(target, f))
    refresh.refresh_applications(spark, tables, run)
    out = sinks.read_buckets(spark, f"{run}/output")
    batch = attributes.application_plain_fields(spark, sf_dir("0.001")).filter(F.col("is_archived") != "yes")
    _same(out, batch)


def test_replayed_batch_changes_nothing(spark, tmp_path):
    tables = str(tmp_path / "tables")
    _split(spark, "loan_entries", tables, 2)
    run = str(tmp_path / "run")
    refresh.refresh_loans(spark, tables, run)
    before = sorted(map(tuple, sinks.read_buckets(spark, f"{run}/output").collect()))
    # The last batch's step comes again, from the same inputs: once as it was, once as if nothing of it had been kept.
    received = spark.read.parquet(f"{run}/received")
    last = received.agg(F.max("_batch")).first()[0]
    dirty = received.filter(F.col("_batch") == last).filter("lower(trim(sublan_id)) <> 'lan'").select("sublan_id").distinct()
    rebuilt = refresh.loan_balances_rebuild()(received.drop("_batch", "_bucket"), dirty)
    buckets = [r[0] for r in dirty.select(sinks.bucket_of("sublan_id")).distinct().collect()]
    for step in (last, last + 1):
        sinks.replace_in_buckets(spark, f"{run}/output", rebuilt, "sublan_id", dirty, buckets, step)
        assert sorted(map(tuple, sinks.read_buckets(spark, f"{run}/output").collect())) == before


def _files(table):
    return {os.path.join(folder, name) for folder, _, names in os.walk(table) for name in names if name.endswith(".parquet")}


def test_only_buckets_of_changed_keys_are_written(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(200).selectExpr("cast(id as string) AS k", "1 AS v")
    sinks.replace_in_buckets(spark, table, rows, "k", rows.select("k"), range(sinks.BUCKETS), 0)
    before = _files(table)
    asked = spark.createDataFrame([("7",), ("8",)], "k string")
    changed = {r[0] for r in asked.select(sinks.bucket_of("k")).collect()}
    sinks.replace_in_buckets(spark, table, rows.filter("k = '7'").withColumn("v", F.lit(2)), "k", asked, changed, 1)
    assert {f"_bucket={b}" for b in changed} == {os.path.basename(os.path.dirname(f)) for f in before ^ _files(table)}
    assert {tuple(r) for r in sinks.read_buckets(spark, table).collect()} == {
        (str(n), 2 if n == 7 else 1) for n in range(200) if n != 8}


def test_a_step_cut_off_while_overwriting_loses_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(300).selectExpr("cast(id as string) AS k", "1 AS v")
    sinks.replace_in_buckets(spark, table, rows, "k", rows.select("k"), range(sinks.BUCKETS), 0)
    asked = rows.filter("k = '7'").select("k")
    bucket = asked.select(sinks.bucket_of("k")).first()[0]
    sinks.replace_in_buckets(spark, table, rows.limit(0), "k", asked, [bucket], 1)
    # As if the run had ended after the old partition was removed and before the new one was in place.
    os.rename(f"{table}/_bucket={bucket}", str(tmp_path / "gone"))
    assert sinks.read_buckets(spark, table).count() < 299
    sinks.replace_in_buckets(spark, table, rows.limit(0), "k", asked, [bucket], 1)
    assert {r.k for r in sinks.read_buckets(spark, table).collect()} == {str(n) for n in range(300) if n != 7}


def test_a_bucket_can_become_empty(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    bucket = [r[0] for r in rows.select(sinks.bucket_of("k")).collect()]
    sinks.replace_in_buckets(spark, table, rows, "k", rows, bucket, 0)
    sinks.replace_in_buckets(spark, table, rows.limit(0), "k", rows, bucket, 1)
    left = sinks.read_buckets(spark, table)
    assert left.count() == 0 and left.columns == ["k", "v"]


def test_observation_refresh_equals_batch(spark, tmp_path):
    tables = str(tmp_path / "tables")
    _split(spark, "loan_entries", tables, 2)
    for name in ("sublan", "sublan_collection", "loan_scheme", "lapp_meta"):
        os.symlink(os.path.join(sf_dir("0.001"), f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    run = str(tmp_path / "run")
    refresh.refresh_observations(spark, tables, run)
    whole = observations.loan_monthly_observations(spark, sf_dir("0.001")).checkpoint()
    _same(sinks.read_buckets(spark, f"{run}/output"), whole)
    _same(sinks.read_buckets(spark, f"{run}/snapshot"), observations.snapshot(whole))


def test_application_table_refresh_equals_batch(spark, tmp_path):
    from lendlake.plans.origination import datasets

    tables = str(tmp_path / "tables")
    _split(spark, "lapp_meta", tables, 2)
    for name in (*datasets.OTHER_TABLES, "process_meta"):
        os.symlink(os.path.join(sf_dir("0.001"), f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    run = str(tmp_path / "run")
    refresh.refresh_application_table(spark, tables, run)
    _same(sinks.read_buckets(spark, f"{run}/output"), datasets.application_dataset(spark, sf_dir("0.001")))
    _same(sinks.read_buckets(spark, f"{run}/personal"), datasets.application_personal_dataset(spark, sf_dir("0.001")))


def test_publish_replaces_by_key_and_skips_queued(spark, tmp_path):
    from lendlake.sources import sinks

    table = str(tmp_path / "t")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    sinks.publish(spark, table, lambda cur: sinks.insert_missing(cur, first, ["k"]))
    more = spark.createDataFrame([("b", 9), ("c", 3)], "k string, v int")
    sinks.publish(spark, table, lambda cur: sinks.insert_missing(cur, more, ["k"]))
    assert sorted(map(tuple, sinks.read_latest(spark, table).collect())) == [("a", 1), ("b", 2), ("c", 3)]
    rebuilt = spark.createDataFrame([("b", 5)], "k string, v int")
    asked = spark.createDataFrame([("b",), ("c",)], "k string")
    sinks.publish(spark, table, lambda cur: sinks.replace_by_key(cur, rebuilt, ["k"], asked))
    assert sorted(map(tuple, sinks.read_latest(spark, table).collect())) == [("a", 1), ("b", 5)]
    assert sinks.newest_version(spark, table) == 2


def test_clean_ledger_written_with_quarantine(spark, tmp_path):
    from lendlake.plans.loans import ledger

    out = str(tmp_path / "ledger")
    ledger.write_clean_ledger(spark, sf_dir("0.001"), out)
    clean = spark.read.parquet(f"{out}/loan_entries_clean")
    assert clean.count() == ledger.ledger_ingest(spark, sf_dir("0.001")).count()
    assert clean.select("id").distinct().count() == clean.count()
    assert "reject_reason" in spark.read.parquet(f"{out}/loan_entries_quarantine").columns


def test_streams_match_reference_sql(spark, sf001):
    from lendlake.plans.loans import expected_sql as LX
    from lendlake.plans.origination import expected_sql as AX
    from support import assert_same_rows

    assert_same_rows(refresh.loan_refresh_stream(spark, sf001), LX.LOAN_MONTH_BALANCES_SQL, sf001)
    assert_same_rows(refresh.application_dirty_keys(spark, sf001), AX.APPLICATION_DIRTY_KEYS_SQL, sf001)
    assert_same_rows(refresh.application_refresh_stream(spark, sf001), AX.APPLICATION_REFRESH_STREAM_SQL, sf001)


BACKLOGS = [
    (refresh.application_dataset_refresh, "lapp_meta"),
    (refresh.loan_refresh_stream, "loan_entries"),
    (refresh.loan_observation_refresh, "loan_entries"),
    (refresh.application_refresh_stream, "lapp_meta"),
    (post_changes.post_change_log, "wp_post_changes"),
    (refresh.application_dirty_keys, "lapp_meta"),
]


@pytest.mark.parametrize("query,table", BACKLOGS, ids=[query.__name__ for query, _ in BACKLOGS])
def test_a_backlog_of_files_is_one_batch(spark, tmp_path, monkeypatch, query, table):
    """The number of batches, each of which rewrites buckets, doesn't grow with the number of files."""
    tables, run = str(tmp_path / "tables"), str(tmp_path / "run")
    _split(spark, table, tables, 3)
    for name in os.listdir(sf_dir("0.001")):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(sf_dir("0.001"), name), os.path.join(tables, name))
    for module in ("lendlake.session", "lendlake.streaming.post_changes"):
        monkeypatch.setattr(f"{module}.new_run_dir", lambda *_: run)
    assert not query(spark, tables).isEmpty()
    assert {name for name in os.listdir(f"{run}/checkpoint/commits") if name.isdigit()} == {"0"}
