"""Origination, outreach and retention queries against their reference SQL (sf0.01 and odd tables)."""

import pytest

from lendlake.plans.origination import attributes, links, process
from lendlake.plans.origination import expected_sql as X
from lendlake.plans.outreach import call_queue
from lendlake.plans.retention import archive
from support import assert_same_rows

CASES = [
    (attributes.application_attributes_latest, X.APPLICATION_ATTRIBUTES_LATEST_SQL),
    (attributes.application_plain_fields, X.APPLICATION_PLAIN_FIELDS_SQL),
    (attributes.application_clean_attributes, X.APPLICATION_CLEAN_ATTRIBUTES_SQL),
    (attributes.contact_validation, X.CONTACT_VALIDATION_SQL),
    (attributes.application_change_seed, X.APPLICATION_CHANGE_SEED_SQL),
    (attributes.shared_mobile_groups, X.SHARED_MOBILE_GROUPS_SQL),
    (process.application_funnel_milestones, X.APPLICATION_FUNNEL_MILESTONES_SQL),
    (process.application_activity_span, X.APPLICATION_ACTIVITY_SPAN_SQL),
    (process.application_bureau_pulls, X.APPLICATION_BUREAU_PULLS_SQL),
    (process.application_stage_turnaround, X.APPLICATION_STAGE_TURNAROUND_SQL),
    (process.channel_conversion, X.CHANNEL_CONVERSION_SQL),
    (process.application_funnel_daily, X.APPLICATION_FUNNEL_DAILY_SQL),
    (process.process_dataset, X.PROCESS_DATASET_SQL),
    (call_queue.call_enqueue, X.CALL_ENQUEUE_SQL),
    (call_queue.call_duplicate_resolution, X.CALL_DUPLICATE_RESOLUTION_SQL),
    (attributes.lead_conversion, X.LEAD_CONVERSION_SQL),
    (call_queue.call_suppress_in_progress, X.CALL_SUPPRESS_IN_PROGRESS_SQL),
    (links.application_ops_process, X.APPLICATION_OPS_PROCESS_SQL),
    (links.application_verification_checks, X.APPLICATION_VERIFICATION_CHECKS_SQL),
    (links.application_credit_exposure, X.APPLICATION_CREDIT_EXPOSURE_SQL),
    (links.application_outreach_counters, X.APPLICATION_OUTREACH_COUNTERS_SQL),
    (call_queue.agency_queue_load, X.AGENCY_QUEUE_LOAD_SQL),
    (call_queue.call_application_candidates, X.CALL_APPLICATION_CANDIDATES_SQL),
    (call_queue.call_lead_candidates, X.CALL_LEAD_CANDIDATES_SQL),
    (call_queue.call_close_moved_ahead, X.CALL_CLOSE_MOVED_AHEAD_SQL),
    (archive.sweep_orphan_applications, X.SWEEP_ORPHAN_APPLICATIONS_SQL),
    (archive.purge_junk_applications, X.PURGE_JUNK_APPLICATIONS_SQL),
    (archive.archive_incomplete_applications, X.ARCHIVE_INCOMPLETE_APPLICATIONS_SQL),
    (archive.archive_rejected_applications, X.ARCHIVE_REJECTED_APPLICATIONS_SQL),
    (archive.archive_leads, X.ARCHIVE_LEADS_SQL),
    (archive.archive_restore, X.ARCHIVE_RESTORE_SQL),
    (archive.retention_run, X.RETENTION_RUN_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
