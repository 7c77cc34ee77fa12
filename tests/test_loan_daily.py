"""Daily dues, waterfall and ageing against a day-by-day recursive SQL statement of the rules."""

import pytest

from lendlake.plans.loans import daily
from lendlake.plans.loans import expected_sql as X
from support import assert_same_rows, sf_dir

CASES = [
    (daily.loan_daily_postings, X.LOAN_DAILY_POSTINGS_SQL),
    (daily.loan_daily_balances, X.LOAN_DAILY_BALANCES_SQL),
    (daily.loan_dues_waterfall, X.LOAN_DUES_WATERFALL_SQL),
    (daily.loan_fifo_ageing, X.LOAN_FIFO_AGEING_SQL),
    (daily.loan_month_rollup, X.LOAN_MONTH_ROLLUP_SQL),
    (daily.loan_grace_dpd, X.LOAN_GRACE_DPD_SQL),
    (daily.loan_dpd_buckets, X.LOAN_DPD_BUCKETS_SQL),
    (daily.dpd_roll_rates, X.DPD_ROLL_RATES_SQL),
    (daily.loan_relevant_principal, X.LOAN_RELEVANT_PRINCIPAL_SQL),
]


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_recursive_sql(spark, job, sql, sf):
    tables = sf_dir(sf)
    assert_same_rows(job(spark, tables), sql, tables)
