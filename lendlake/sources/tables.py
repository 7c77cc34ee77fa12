"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its declared schema, so a file whose column types differ fails at
scan time instead of silently changing the meaning of a job. Only the columns a job selects
are read: Catalyst prunes the Parquet scan to them and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()
S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EAV_FIELDS = (("object_id", S), ("coll_id", S), ("coll_type", S), ("meta_key", S), ("meta_value", S))

SCHEMAS: dict[str, T.StructType] = {
    "loan_entries": _schema(
        ("id", T.LongType()), ("lan_id", S), ("sublan_id", S), ("entry_date", T.DateType()),
        ("entry_timestamp", TS), ("due_date", T.DateType()), ("txn_set", S), ("txn_set_id", S),
        ("entry_set", S), ("entry_set_id", S), ("head", S), ("account", S), ("subgroup", S),
        ("debit", MONEY), ("credit", MONEY), ("reason", S), ("txn_ref", S), ("success_ref", S),
        ("user", S), ("voucher_no", S), ("current_meta", S),
    ),
    "sublan": _schema(*EAV_FIELDS),
    "loan_scheme": _schema(*EAV_FIELDS),
    "sublan_collection": _schema(
        ("object_id", S), ("reference_id", S), ("coll_type", S), ("meta_key", S), ("meta_value", S),
    ),
    "lapp_meta": _schema(*EAV_FIELDS, ("updated_by", S), ("stamp", TS)),
    "lead_meta": _schema(*EAV_FIELDS, ("updated_by", S), ("stamp", TS)),
    "process_turnaround": _schema(
        ("id", T.LongType()), ("lapp_id", S), ("process_id", S), ("process_type", S),
        ("process_stage", S), ("process_status", S), ("process_dt", TS), ("updated_by", S),
    ),
    "process_meta": _schema(
        ("lapp_id", S), ("process_id", S), ("process_type", S), ("process_dt", TS), ("updated_by", S),
    ),
    "credit_accounts": _schema(("lapp_id", S), ("acct_type", S), ("current_bal", S)),
    "callcenter_queue": _schema(
        ("object_id", S), ("object_type", S), ("mobile_number", S), ("agency", S), ("stage", S),
        ("status", S), ("reason", S), ("personal_email", S), ("channel_code", S), ("product", S),
        ("loan_city", S), ("object_date", T.DateType()), ("email_count", T.IntegerType()),
        ("sms_count", T.IntegerType()), ("calling_count", T.IntegerType()),
        ("calling_start_date", TS), ("calling_end_date", TS),
    ),
    "call_center_agencies": _schema(("object_id", S), ("agency", S)),
    "wp_posts": _schema(
        ("id", T.LongType()), ("post_parent", T.LongType()), ("post_type", S), ("post_date", TS),
        ("post_name", S), ("post_title", S),
    ),
    "wp_post_changes": _schema(
        ("change_id", T.LongType()), ("op", S), ("post_id", T.LongType()), ("post_name", S), ("post_title", S),
        ("edit_last", S), ("changed_at", TS),
    ),
    # The type of each application (coll_id 'lapp') and the squad of each city (coll_id 'loan_city').
    "squad_routing": _schema(("object_id", S), ("coll_id", S), ("meta_key", S), ("meta_value", S)),
    # The application table as it was last stored.
    "all_apps_dataset": _schema(
        *[(name, S) for name in (
            "lapp_id lan_id process_id customer_id mapp_id lead_id nbfc squad channel_code referral_code "
            "requested_scheme req_product_id loan_city utm_source utm_medium utm_source_medium utm_referrer "
            "utm_campaign utm_campaign_id utm_device utm_mobile_os utm_term gclid utm_ad utm_adset utm_ad_id "
            "utm_time utm_origin utm_origin_flow current_stage current_status is_archived relationship_manager "
            "rejected_reason educational_qualification employer_name employment_year gender marital_status "
            "job_type dob employment_duration emi_outflow rent_outflow job_subtype end_use doc_combo kyc_method "
            "no_offers_reason no_offers_id equifax_score equifax_writeoff equifax_overdue equifax_temp_rejection "
            "equifax_temp_reason credit_score non_financial_credit_score preferred_agreement_method "
            "lt_generic_fail auto_reject_reason rejected_by bv_vendor cpv_office_vendor cpv_resi_vendor").split()],
        *[(name, T.IntegerType()) for name in (
            "requested_tenure age cibil_score crif_score bank_statement_read auto_approval auto_reject").split()],
        *[(name, T.LongType()) for name in (
            "outbound_email_count outbound_sms_count outbound_calling_count").split()],
        *[(name, T.DecimalType(11, 0)) for name in (
            "req_amount").split()],
        *[(name, T.DecimalType(8, 0)) for name in (
            "fixed_income").split()],
        *[(name, T.DecimalType(30, 2)) for name in (
            "hl_current_outstanding cc_current_outstanding non_hl_current_outstanding").split()],
        *[(name, TS) for name in (
            "lapp_datetime kyc_completed_dt dataset_timestamp first_activity_dt last_activity_dt rejected_dt "
            "orig_login_dt decision_init_dt ops_init_dt approval_init_dt form_completed_dt "
            "decision_completion_time documentation_init_time approval_done_dt rate_checked_dt offer_availed_dt "
            "doc_uploaded_dt bv_init_dt bv_done_dt cpv_office_init_dt cpv_office_done_dt cpv_resi_init_dt "
            "cpv_resi_done_dt outbound_calling_start_dt outbound_calling_end_dt").split()],
    ),
    "object_archive": _schema(
        ("object_id", S), ("object_type", S), ("object_date", T.DateType()), ("stamp", TS), ("stage", S),
        ("meta", S), ("is_meta", T.IntegerType()), ("meta_deleted", T.IntegerType()),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).loan_entries``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
