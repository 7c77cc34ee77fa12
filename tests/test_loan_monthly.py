"""Monthly ledger queries against their reference SQL, on the sf0.01 and odd tables."""

import pytest

from lendlake.plans.loans import calendar, monthly
from lendlake.plans.loans import expected_sql as X
from support import assert_same_rows

CASES = [
    (calendar.loan_month_calendar, X.LOAN_MONTH_CALENDAR_SQL),
    (calendar.loan_day_spine, X.LOAN_DAY_SPINE_SQL),
    (monthly.loan_month_balances, X.LOAN_MONTH_BALANCES_SQL),
    (monthly.loan_period_flows, X.LOAN_PERIOD_FLOWS_SQL),
    (monthly.loan_cumulative_balances, X.LOAN_CUMULATIVE_BALANCES_SQL),
    (monthly.loan_milestones, X.LOAN_MILESTONES_SQL),
    (monthly.loan_instalment_split, X.LOAN_INSTALMENT_SPLIT_SQL),
    (monthly.loan_moratorium_flags, X.LOAN_MORATORIUM_FLAGS_SQL),
    (monthly.loan_terms_as_of, X.LOAN_TERMS_AS_OF_SQL),
    (monthly.loan_status_history, X.LOAN_STATUS_HISTORY_SQL),
    (monthly.loan_bounce_metrics, X.LOAN_BOUNCE_METRICS_SQL),
    (monthly.loan_last_debit_outcome, X.LOAN_LAST_DEBIT_OUTCOME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
