"""Plan checks: the loan and application jobs stay on the JVM, partition their windows and
never form Cartesian products."""

import pytest

from lendlake.plans.loans import daily, ledger, monthly, reports
from lendlake.plans.origination import attributes, process
from lendlake.plans.retention import archive

JOBS = [monthly.loan_month_balances, monthly.loan_terms_as_of, daily.loan_grace_dpd, daily.loan_daily_observations,
        reports.loan_ledger_statement, reports.credit_line_utilization, attributes.application_plain_fields,
        process.process_dataset]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in plan, bad
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line and "windowspecdefinition(ROWS" not in line
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith(("specifiedwindowframe", "RowFrame")), line


def test_ledger_scan_is_pruned(spark, sf001):
    plan = _plan(monthly.loan_month_balances(spark, sf001))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    for unused in ("reason", "voucher_no", "txn_ref", "entry_timestamp"):
        assert unused not in scan.split("ReadSchema:")[1]


def test_a_stored_ledger_is_not_shuffled(spark, sf001, tmp_path):
    settings = {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        ledger.store_ledger(spark, sf001, "clean_legs", str(tmp_path / "legs"), buckets=8)
        stored = ledger.stored_ledger(spark, "clean_legs")
        assert stored.select(*ledger.LEDGER_COLUMNS).exceptAll(ledger.ledger_ingest(spark, sf001).select(*ledger.LEDGER_COLUMNS)).isEmpty()
        jobs = {
            "balances": monthly.month_balances(monthly.month_ledger(ledger.ledger_days(stored))),
            "ageing": daily.grace_dpd(daily.month_rollup_state(daily.daily_state(ledger.ledger_days(stored), sparse=True))),
            "left": reports.instalments_left(stored),
            "closures": reports.closure_details(stored),
        }
        for name, job in jobs.items():
            assert "Exchange" not in _plan(job), name
        assert sorted(jobs["balances"].collect()) == sorted(monthly.loan_month_balances(spark, sf001).collect())
        assert sorted(jobs["left"].collect()) == sorted(reports.loan_instalments_left(spark, sf001).collect())
    finally:
        for name in settings:
            spark.conf.unset(name)
        spark.sql("DROP TABLE IF EXISTS clean_legs")


def test_archive_documents_are_read_in_small_batches(spark, sf001):
    """An Arrow batch would hold ten thousand documents and all their attributes in a worker at once."""
    plan = _plan(archive.archive_restore(spark, sf001))
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
