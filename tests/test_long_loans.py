"""A loan with thousands of posting days and many reversals, against a day-by-day fold in Python."""

import random
import re
from datetime import date, timedelta

import pytest
from builders import frame, instalment, leg, payment
from support import sf_dir

from lendlake.plans.loans import calendar, daily, ledger, monthly, observations, outlook, reports, risk, terms
from lendlake.plans.loans.ledger import clean_ledger, ledger_days


def test_many_reversals_in_a_long_loan(spark):
    # Days made up for this test: every third day bills, every fifth takes more back than is due.
    pick, first, rows = random.Random(2), date(2010, 1, 1), []
    for k in range(5000):
        day = (first + timedelta(days=k)).isoformat()
        if k % 3 == 0:
            rows += instalment(day, pick.randrange(50, 100), pick.randrange(1, 20))
        elif k % 5 == 0:
            back = pick.randrange(50, 400)
            rows.append(leg(day, "Loan Account Monthly Instalment", credit=back))
            rows.append(leg(day, "Loan Account Instalment Dues", debit=back))
        else:
            rows += payment(day, pick.randrange(1, 60))
    days = ledger_days(clean_ledger(frame(spark, rows)))
    state = daily.waterfall(daily.balances(daily.postings(daily.dense_days(days, first + timedelta(days=4999)))))
    got = state.select("obs_date", "p_inst", "_cap", "_comp", "_fold", "closing_instalment").orderBy("obs_date").collect()
    assert len(got) == 5000 and got[0]["_fold"] == 1
    bucket, floors = 0, 0
    for r in got:
        bucket = min(bucket + r.p_inst, r["_cap"])
        floors += bucket < 0
        bucket = bucket if bucket > 0 and r["_comp"] == 1 else 0
        assert r.closing_instalment == bucket
    assert floors > 50


def test_instalments_left_do_not_depend_on_blocks(spark, monkeypatch):
    # Two loans made up for this test, one with half of its instalments paid and one with more paid than billed.
    rows = []
    for k in range(60):
        day = (date(2020, 1, 1) + timedelta(days=30 * k)).isoformat()
        rows += instalment(day, 100 + k, 7) + payment(day, 40 + k // 2)
        rows += instalment(day, 50, 5, sublan_id="SL2") + payment(day, 60, sublan_id="SL2")
    clean = clean_ledger(frame(spark, rows))
    whole = sorted(reports.instalments_left(clean).collect())
    owed = sum(107 + k - 40 - k // 2 for k in range(60))
    assert {r.sublan_id for r in whole} == {"SL1"} and {r.instalments_left for r in whole} == {len(whole)}
    assert sum(r.left_amount for r in whole) == owed == whole[0].total_left
    monkeypatch.setattr(reports, "ID_BLOCK_BITS", 4)
    assert sorted(reports.instalments_left(clean).collect()) == whole


DEALT = [
    daily.loan_daily_observations,
    daily.loan_month_rollup,
    observations.loan_monthly_observations,
    observations.loan_snapshot,
    observations.loan_monthly_observations_legacy,
    daily.loan_dpd_buckets,
    daily.loan_grace_dpd,
    daily.dpd_roll_rates,
    reports.customer_portfolio,
    outlook.asset_quality_report,
    daily.loan_fifo_ageing,
    daily.loan_dues_waterfall,
    daily.loan_relevant_principal,
    risk.bounce_risk_model,
]


@pytest.mark.parametrize("job", DEALT, ids=[job.__name__ for job in DEALT])
def test_tasks_follow_the_length_of_spines(spark, monkeypatch, job):
    """Loans are dealt out to more tasks as their spines grow, though little is shuffled."""
    plans = []

    def with_bounds(days, *args):
        plans.append(days._jdf.queryExecution().executedPlan().toString())
        return calendar.with_bounds(days, *args)

    monkeypatch.setattr(calendar, "ROWS_PER_TASK", 50)
    for module in (daily, monthly):
        monkeypatch.setattr(module, "with_bounds", with_bounds)
    job(spark, sf_dir("0.001"))
    parts = [re.search(r"hashpartitioning\(sublan_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan) for plan in plans]
    assert parts and all(found and int(found[1]) > 2 * spark.sparkContext.defaultParallelism for found in parts)


LEDGER_DEALT = [
    daily.loan_month_rollup,
]


@pytest.mark.parametrize("job", LEDGER_DEALT, ids=[job.__name__ for job in LEDGER_DEALT])
def test_tasks_follow_the_size_of_the_ledger(spark, monkeypatch, job):
    """Legs are compared in more tasks as the ledger grows, whatever the session's number of shuffle partitions."""
    parts, with_norms = [], ledger.with_norms

    def counted(legs):
        parts.append(legs.rdd.getNumPartitions())
        return with_norms(legs)

    monkeypatch.setattr(ledger, "LEGS_PER_TASK", 50, raising=False)
    monkeypatch.setattr(ledger, "with_norms", counted)
    job(spark, sf_dir("0.001"))
    assert parts and min(parts) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


MONTHS_DEALT = [
    observations.loan_snapshot,
    observations.loan_monthly_observations_legacy,
    daily.loan_relevant_principal,
    monthly.loan_last_debit_outcome,
]


@pytest.mark.parametrize("job", MONTHS_DEALT, ids=[job.__name__ for job in MONTHS_DEALT])
def test_joins_of_months_follow_the_length_of_spines(spark, monkeypatch, job):
    """Months are joined in more tasks as spines grow, whatever the session's number of shuffle partitions."""
    monkeypatch.setattr(calendar, "ROWS_PER_TASK", 50)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large tables
    try:
        plan = job(spark, sf_dir("0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    parts = [int(n) for n in re.findall(r"hashpartitioning\(sublan_id#\d+, obs_month#\d+, (\d+)\)", plan)]
    assert parts and min(parts) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_loans_without_a_looked_up_id_are_dealt_out(spark):
    """Product loans name no application in the scheme layout and scheme loans no account; neither kind meets in one task."""
    # Loans made up for this test, 300 of each layout.
    rows = []
    for k in range(300):
        rows += [(f"P{k}", "sublan", "core", "product_id", "PRD1"), (f"P{k}", "sublan", "core", "lan_id", f"LN{k}"),
                 (f"LN{k}", "lan", "core", "customer_id", f"CU{k}"),
                 (f"P{k}", "sublan", "loan_details", "product_json", '{"base": {"label": "Label %d"}}' % k),
                 (f"S{k}", "sublan", "sublan", "scheme_id", "SCH1"), (f"S{k}", "sublan", "sublan", "lapp_id", f"AP{k}")]
    sublan = frame(spark, [dict(zip(("object_id", "coll_id", "coll_type", "meta_key", "meta_value"), r)) for r in rows], "sublan")
    scheme = {"object_id": "SCH1", "coll_id": "scheme", "meta_key": "scheme_label", "meta_value": "Scheme 1"}
    apps = [{"object_id": f"AP{k}", "coll_id": "lapp", "coll_type": "lapp", "meta_key": "customer_id", "meta_value": f"CA{k}"}
            for k in range(300)]
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in large}
    for key, value in large.items():  # as for large tables
        spark.conf.set(key, value)
    try:
        parts = terms.static_terms(sublan, frame(spark, [scheme], "loan_scheme"), frame(spark, apps, "lapp_meta")).select(
            "sublan_id", "customer_id", "loan_product_label").rdd.glom().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert max(map(len, parts)) < 150
    assert {tuple(r) for part in parts for r in part} == {
        row for k in range(300) for row in ((f"P{k}", f"CU{k}", f"Label {k}"), (f"S{k}", f"CA{k}", "Scheme 1"))}
