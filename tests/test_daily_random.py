"""Random loans (made up for the test) against the day-by-day recursive SQL statement.

The generated books include instalment reversals larger than what is due, waivers, charges,
moratorium and end-of-month moratorium legs, overpayments and closures, so the exact fold,
the deferral restart and the FIFO excess rule are all exercised.
"""

import os
import random

import pytest

from builders import closed, frame, instalment, leg, payment
from lendlake.plans.loans import daily
from lendlake.plans.loans import expected_sql as X
from support import assert_same_rows


def random_book(seed: int, loans: int = 6) -> list[dict]:
    rnd = random.Random(seed)
    rows = []
    for n in range(loans):
        sid = f"SL{seed}{n}"
        kw = {"sublan_id": sid}
        for m in range(1, 7):
            day = f"2023-{m:02d}-{rnd.randint(1, 25):02d}"
            if rnd.random() < 0.8:
                rows += instalment(day, rnd.randint(100, 900), rnd.randint(0, 150), **kw)
            if rnd.random() < 0.5:
                rows += payment(f"2023-{m:02d}-{rnd.randint(1, 28):02d}", rnd.randint(50, 1500), **kw)
            if rnd.random() < 0.2:
                rows.append(leg(day, "Loan Account Monthly Instalment", credit=rnd.randint(100, 2000),
                                entry_set="Instalment", **kw))
            if rnd.random() < 0.3:
                amt = rnd.randint(10, 300)
                rows.append(leg(day, "Loan Account Late Payment Fees", debit=amt, entry_set="Late Payment Fees",
                                txn_set="Late Fee", **kw))
                rows.append(leg(day, "Loan Account Dues", debit=amt, entry_set="Late Payment Fees",
                                txn_set="Late Fee", **kw))
            if rnd.random() < 0.15:
                rows.append(leg(day, "Penalty Waiver", debit=rnd.randint(5, 100), entry_set="Receipt",
                                txn_set="Receipt", **kw))
            if rnd.random() < 0.15:
                rows.append(leg(day, "Monthly Interest(EMI)", credit=1, head="Interest Income",
                                entry_set="Moratorium Interest", txn_set="Moratorium", subgroup="moratorium", **kw))
            if rnd.random() < 0.15:
                rows.append(leg(f"2023-{m:02d}-28", "Loan Account Future Dues", debit=0, entry_set="EOM Moratorium",
                                txn_set="EOM Moratorium", subgroup="eom_moratorium",
                                due_date=f"2023-{m:02d}-05", **kw))
        if rnd.random() < 0.7:
            rows += closed(f"2023-{rnd.randint(7, 9):02d}-{rnd.randint(1, 28):02d}", **kw)
    return rows


@pytest.fixture(scope="module")
def book_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("book"))
    rows = random_book(1) + random_book(2) + random_book(3)
    frame(spark, rows).coalesce(1).write.parquet(os.path.join(path, "loan_entries.parquet"))
    return path


@pytest.mark.parametrize("job,sql", [
    (daily.loan_daily_postings, X.LOAN_DAILY_POSTINGS_SQL),
    (daily.loan_dues_waterfall, X.LOAN_DUES_WATERFALL_SQL),
    (daily.loan_fifo_ageing, X.LOAN_FIFO_AGEING_SQL),
    (daily.loan_month_rollup, X.LOAN_MONTH_ROLLUP_SQL),
    (daily.loan_grace_dpd, X.LOAN_GRACE_DPD_SQL),
], ids=["postings", "waterfall", "fifo", "rollup", "grace"])
def test_random_books(spark, book_dir, job, sql):
    assert_same_rows(job(spark, book_dir), sql, book_dir)


def test_sparse_spine_gives_the_same_months(spark, book_dir):
    from lendlake.plans.loans.ledger import clean_ledger, ledger_days
    from lendlake.sources.tables import read_table

    days = ledger_days(clean_ledger(read_table(spark, book_dir, "loan_entries")))
    dense = daily.grace_dpd(daily.month_rollup_state(daily.daily_state(days)))
    sparse = daily.grace_dpd(daily.month_rollup_state(daily.daily_state(days, sparse=True)))
    roll_d = daily.month_rollup(daily.month_rollup_state(daily.daily_state(days)))
    roll_s = daily.month_rollup(daily.month_rollup_state(daily.daily_state(days, sparse=True)))
    assert sorted(dense.collect()) == sorted(sparse.collect())
    assert sorted(roll_d.collect()) == sorted(roll_s.collect())


def test_expanded_sparse_equals_dense(spark, book_dir):
    from lendlake.plans.loans.ledger import clean_ledger, ledger_days
    from lendlake.sources.tables import read_table

    days = ledger_days(clean_ledger(read_table(spark, book_dir, "loan_entries")))
    dense = daily.daily_observations(daily.daily_state(days))
    expanded = daily.daily_observations(daily.expand_quiet_days(daily.daily_state(days, sparse=True)))
    assert dense.count() == expanded.count()
    assert dense.subtract(expanded).count() == 0 and expanded.subtract(dense).count() == 0
