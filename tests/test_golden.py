"""Hand-worked cases of the loan book rules (amounts and dates made up for the tests)."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from builders import closed, frame, instalment, leg, payment
from lendlake.plans.loans import daily, monthly, reports
from lendlake.plans.loans.ledger import clean_ledger, ledger_days


def _daily(spark, rows):
    d = daily.daily_state(ledger_days(clean_ledger(frame(spark, rows))))
    return {r["obs_date"]: r for r in daily.daily_observations(d).collect()}


def _grace(spark, rows):
    d = daily.daily_state(ledger_days(clean_ledger(frame(spark, rows))))
    return {r["obs_month"]: r for r in daily.grace_dpd(daily.month_rollup_state(d)).collect()}


def test_fifo_ageing(spark):
    rows = (instalment("2023-01-01", 1400, 200) + instalment("2023-02-01", 600, 100)
            + payment("2023-02-10", 1500) + payment("2023-02-20", 200) + closed("2023-03-31"))
    by_day = _daily(spark, rows)
    jan31, feb10, feb20 = by_day[date(2023, 1, 31)], by_day[date(2023, 2, 10)], by_day[date(2023, 2, 20)]
    assert (jan31["closing_instalment_principal"], jan31["closing_instalment_interest"]) == (1400, 200)
    assert (jan31["dpd_start"], jan31["dpd_days"]) == (date(2023, 1, 1), 30)
    assert (feb10["closing_instalment_principal"], feb10["closing_instalment_interest"]) == (600, 200)
    assert (feb10["dpd_start"], feb10["dpd_days"]) == (date(2023, 1, 1), 40)
    assert (feb20["closing_instalment_principal"], feb20["closing_instalment_interest"]) == (500, 100)
    assert (feb20["dpd_start"], feb20["dpd_days"]) == (date(2023, 2, 1), 19)


def test_waterfall_penalty_first(spark):
    rows = (instalment("2023-01-05", 9000, 0)
            + [leg("2023-01-05", "Loan Account Dues", debit=1000, entry_set="Late Payment Fees", txn_set="Late Fee"),
               leg("2023-01-05", "Loan Account Late Payment Fees", debit=1000, entry_set="Late Payment Fees",
                   txn_set="Late Fee"),
               leg("2023-01-05", "Late Payment Fees", credit=1000, head="Fee Income",
                   entry_set="Late Payment Fees", txn_set="Late Fee")]
            + closed("2023-01-10"))
    day = _daily(spark, rows)[date(2023, 1, 5)]
    assert day["closing_dues_account"] == Decimal("10000.00")
    assert (day["closing_penalty_dues"], day["closing_instalment"], day["closing_primary_dues"]) == (1000, 9000, 0)


def test_overpayment(spark):
    rows = [leg("2023-01-05", "Loan Account Dues", credit=50, entry_set="Receipt", txn_set="Receipt")] + \
        closed("2023-01-06")
    day = _daily(spark, rows)[date(2023, 1, 5)]
    assert (day["closing_penalty_dues"], day["closing_eom_adjustment"], day["closing_instalment"],
            day["closing_primary_dues"], day["dpd_days"]) == (-50, 0, 0, 0, 0)


def test_grace_day(spark):
    for paid, expect in (("2023-02-02", (26, 0)), ("2023-02-03", (26, 26))):
        rows = instalment("2023-01-05", 1000, 0) + payment(paid, 1000) + closed("2023-03-31")
        jan = _grace(spark, rows)["202301"]
        assert (jan["eom_dpd_days"], jan["dpd_days"]) == expect


def test_moratorium_pauses_dpd(spark):
    rows = (instalment("2023-01-05", 1000, 0)
            + [leg("2023-02-10", "Monthly Interest(EMI)", credit=1, head="Interest Income",
                   entry_set="Moratorium Interest", txn_set="Moratorium", subgroup="moratorium")]
            + closed("2023-03-31"))
    by_day = _daily(spark, rows)
    assert by_day[date(2023, 1, 31)]["dpd_days"] == 26
    assert by_day[date(2023, 2, 28)]["dpd_days"] == 26
    assert by_day[date(2023, 3, 1)]["dpd_days"] == 27


def test_buckets_and_movement(spark):
    g = spark.createDataFrame([("L", f"20230{i + 1}", v) for i, v in enumerate([0, 31, 60, 30, 0])],
                              "sublan_id string, obs_month string, dpd_days int")
    rows = daily.dpd_buckets(g).orderBy("obs_month").collect()
    assert [r["dpd_bucket"] for r in rows] == ["Regular", "31-60", "31-60", "1-30", "Regular"]
    assert [r["dpd_movement"] for r in rows] == ["stable", "flow", "stable", "Roll Back", "normalize"]
    assert rows[0]["previous_dpd"] == ""


def test_back_dated_status(spark):
    rows = [leg("2023-02-10", "Active", head="Loan Status", entry_set="Loan Status", txn_set="Loan Setup", leg_id=1),
            leg("2023-01-20", "Hold", head="Loan Status", entry_set="Loan Status", txn_set="Loan Setup", leg_id=2),
            leg("2023-01-01", "Loan Sanction", debit=100, entry_set="Loan Sanction", txn_set="Loan Setup", leg_id=3)]
    rows += closed("2023-02-28", leg_id=4)
    clean = clean_ledger(frame(spark, rows))
    months = monthly.month_ledger(ledger_days(clean))
    st = {r["obs_month"]: r["loan_status"] for r in monthly.status_history(months).collect()}
    assert st["202301"] == "Hold" and st["202302"] == "closed"


def test_instalments_left(spark):
    rows = [leg(f"2023-0{i}-05", "Loan Account Monthly Instalment", debit=100, entry_set="Instalment",
                txn_set="Monthly Instalment", leg_id=10 + i) for i in (1, 2, 3)]
    rows += [leg("2023-03-10", "Loan Account Instalment Dues", credit=150, entry_set="Receipt", txn_set="Receipt",
                 leg_id=20)]
    out = reports.instalments_left(clean_ledger(frame(spark, rows))).orderBy("id").collect()
    assert [r["left_amount"] for r in out] == [50, 100]
    assert out[0]["instalments_left"] == 2 and out[0]["total_left"] == 150


def test_repeated_legs_count_once(spark):
    rows = instalment("2023-01-01", 100, 10) + closed("2023-01-31")
    dup = rows + [dict(rows[0])]
    a = monthly.month_balances(monthly.month_ledger(ledger_days(clean_ledger(frame(spark, rows)))))
    b = monthly.month_balances(monthly.month_ledger(ledger_days(clean_ledger(frame(spark, dup)))))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.filter(F.col("instalment") == 110).count() == 1
