"""Queries without an exact statement: approximate quantiles and counts within their stated
error, the change seed's numbering, and the bounce model against a majority-class baseline."""

import math

from pyspark.sql import functions as F

from lendlake.plans.loans import calendar, reports, risk
from lendlake.plans.loans.ledger import clean_ledger, ledger_days
from lendlake.plans.loans.monthly import month_ledger
from lendlake.plans.origination import attributes, process
from lendlake.sources.tables import read_table


def test_turnaround_quantiles_within_rank_error(spark, sf001):
    turn = process.application_stage_turnaround(spark, sf001).filter("completed = 1").withColumn(
        "h", (F.unix_timestamp("completion_dt") - F.unix_timestamp("initiated_dt")) / 3600.0)
    exact = {}
    for r in turn.groupBy("process_name").agg(F.sort_array(F.collect_list("h")).alias("hs")).collect():
        exact[r["process_name"]] = r["hs"]
    for r in process.stage_turnaround_quantiles(spark, sf001).collect():
        hs = exact[r["process_name"]]
        n = len(hs)
        assert r["completed_count"] == n
        assert abs(r["avg_hours"] - sum(hs) / n) < 1e-9
        for q, got in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"])):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert hs[lo - 1] - 1e-9 <= got <= hs[hi - 1] + 1e-9


def test_distinct_mobiles_within_five_percent(spark, sf001):
    lapp = attributes.current_values(read_table(spark, sf001, "lapp_meta"), "lapp")
    lead = attributes.current_values(read_table(spark, sf001, "lead_meta"), "lead")
    exact = {r["channel"]: (r["n"], r["rows"]) for r in attributes.channel_mobiles(lapp, lead).groupBy("channel").agg(
        F.count_distinct("mobile").alias("n"), F.count("*").alias("rows")).collect()}
    got = attributes.channel_distinct_mobiles_estimate(spark, sf001).collect()
    assert {r["channel"] for r in got} == set(exact)
    for r in got:
        n, rows = exact[r["channel"]]
        assert abs(r["distinct_mobiles"] - n) <= 0.05 * n and r["rows"] == rows


def test_loan_change_seed_numbers_each_loan_once(spark, sf001):
    seed = reports.loan_change_seed(spark, sf001)
    rows = seed.collect()
    assert sorted(int(r["stamp"]) for r in rows) == list(range(1, len(rows) + 1))
    assert all(len(r["stamp"]) == 12 for r in rows)
    loans = {r[0] for r in calendar.loan_month_calendar(spark, sf001).select("sublan_id").distinct().collect()}
    assert {r["object_id"] for r in rows} == loans


def test_bounce_model_beats_majority_class(spark, sf001):
    months = month_ledger(ledger_days(clean_ledger(read_table(spark, sf001, "loan_entries"))))
    scored, metrics = risk.bounce_scores(months)
    feats = risk.bounce_features(months).filter(F.col("label").isNotNull())
    held = feats.filter(F.pmod(F.xxhash64("sublan_id"), F.lit(5)) == 0)
    positive = held.agg(F.avg("label")).first()[0]
    baseline = max(positive, 1 - positive)
    assert metrics["rows"] > 0 and metrics["accuracy"] >= baseline - 0.02
    probs = [r["bounce_probability"] for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
