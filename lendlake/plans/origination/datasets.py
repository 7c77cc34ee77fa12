"""The wide application table and the personal table.

Each is one pivot of the current attribute values (one aggregate, no per-field joins). The
application table is joined on ``lapp_id`` with the results of the other origination jobs and
with the table as it was stored: a missing attribute leaves the stored value in place, and
archived applications, whose attributes are gone, keep their stored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import parse_ts
from lendlake.functions.text import blank_to_null, cut, norm
from lendlake.plans.origination.attributes import CLEAN_KEYS, current_values, typed_fields, zipcode
from lendlake.plans.origination.links import credit_exposure, ops_process, outreach_counters, verification_checks
from lendlake.plans.origination.process import activity_span, funnel_milestones
from lendlake.plans.retention.archive import read_documents, restored_attributes
from lendlake.sources import sinks
from lendlake.sources.tables import read_table

# (column, attribute key, cut length or None, blank becomes NULL)
APPLICATION_FIELDS = (
    ("customer_id", "customer_id", 50, False), ("lead_id", "lead_id", 100, True),
    ("channel_code", "channel_code", 50, False), ("loan_city", "loan_city", None, False),
    ("current_stage", "lapp_stage", 50, False),
    ("mapp_id", "mapp_id", 50, False), ("nbfc", "nbfc", 100, False), ("squad", "delivery_squad", 100, True),
    ("referral_code", "rcode", 50, False), ("requested_scheme", "req_scheme_id", 50, False),
    ("req_product_id", "req_product_id", 100, False),
    ("utm_source", "utm_source", 50, False), ("utm_medium", "utm_medium", 50, False),
    ("utm_source_medium", "utm_source_medium", 50, False), ("utm_referrer", "utm_referrer", None, False),
    ("utm_campaign", "utm_campaign", 50, False), ("utm_campaign_id", "utm_campaign_id", 100, False),
    ("utm_device", "utm_device", 10, False), ("utm_mobile_os", "utm_mobile_os", 10, False),
    ("utm_term", "utm_term", None, False), ("gclid", "gclid", None, False), ("utm_ad", "utm_ad", 200, True),
    ("utm_adset", "utm_adset", 200, True), ("utm_ad_id", "utm_ad_id", None, False),
    ("utm_time", "utm_time", None, False), ("utm_origin", "utm_origin", None, True),
    ("utm_origin_flow", "utm_origin_flow", None, True),
    ("educational_qualification", "educational_qualification", 50, False),
    ("employer_name", "employer_name", 255, False), ("employment_year", "employment_year", 50, False),
    ("gender", "gender", 50, False), ("marital_status", "marital_status", 50, False),
    ("job_type", "job_type", 50, False), ("dob", "dob", None, True),
    ("employment_duration", "employment_duration", None, False), ("emi_outflow", "emi_outflow", None, False),
    ("rent_outflow", "rent_outflow", None, False), ("job_subtype", "job_subtype", None, True),
    ("end_use", "end_use", None, True), ("doc_combo", "doc_combo", None, True),
    ("kyc_method", "kyc_method", None, True), ("no_offers_reason", "no_offers_reason", None, True),
    ("no_offers_id", "no_offers_id", None, True), ("equifax_score", "equifax_score", None, True),
    ("equifax_writeoff", "equifax_writeoff", None, True), ("equifax_overdue", "equifax_overdue", None, True),
    ("equifax_temp_rejection", "equifax_temp_rejection", None, True),
    ("equifax_temp_reason", "equifax_temp_reason", None, True), ("credit_score", "credit_score", None, True),
    ("non_financial_credit_score", "non_financial_credit_score", None, True),
    ("preferred_agreement_method", "preferred_agreement_method", None, False),
    ("lt_generic_fail", "lt_generic_fail", None, False), ("auto_reject_reason", "auto_rejection_rule", None, False),
)

PERSONAL_FIELDS = (
    ("full_name", "full_name", None, False), ("personal_email", "personal_email", None, False),
    ("mobile_number", "mobile_number", 15, False), ("pan_card", "pan_card", 10, True),
    ("home_addr_line1", "home_addr_line1", None, False), ("home_addr_line2", "home_addr_line2", None, False),
    ("home_city", "home_city", None, False), ("office_addr_line1", "office_addr_line1", None, False),
    ("office_addr_line2", "office_addr_line2", None, False), ("office_city", "office_city", None, False),
    ("office_landline_no", "office_landline_no", None, False), ("official_email", "official_email", None, False),
    ("company_mca_id", "company_mca_id", 255, False), ("ip", "ip", None, False),
    ("salary_account_no", "salary_account_no", 20, False), ("salary_bank_name", "salary_bank_name", None, False),
    ("ecs_cust_name", "ecs_cust_name", None, False), ("ecs_bank", "ecs_bank", None, False),
    ("ecs_bank_acc_no", "ecs_bank_acc_no", None, True), ("ecs_ifsc_code", "ecs_ifsc_code", 20, True),
    ("business_name", "business_name", None, True), ("business_address", "business_address", None, False),
    ("business_addr_line1", "business_addr_line1", None, False),
    ("business_addr_line2", "business_addr_line2", None, False), ("business_city", "business_city", None, False),
    ("business_monthly_sales", "business_monthly_sales", None, False),
    ("business_monthly_gp", "business_monthly_gp", None, False),
    ("business_monthly_np", "business_monthly_np", None, False),
    ("fathers_name", "fathers_name", None, True), ("mothers_maiden_name", "mothers_maiden_name", None, True),
    ("aadhar_uid", "aadhar_uid", None, True), ("permanent_address1", "permanent_addr_line1", None, True),
    ("permanent_address2", "permanent_addr_line2", None, True), ("permanent_city", "permanent_city", None, True),
    ("permanent_zipcode", "permanent_zipcode", None, True),
)


def _field(name: str, key: str, n: int | None, skip_blank: bool) -> Column:
    c = cut(key, n) if n else F.col(key)
    return (blank_to_null(c) if skip_blank else c).alias(name)


def attribute_pivot(meta: DataFrame, keys: set[str]) -> DataFrame:
    """One row per application: current text of each key (a stored NULL counts as ''), whether it is
    archived, when its identity was verified and its newest stamp."""
    own = F.col("coll_id") == "lapp"
    key = F.col("meta_key")
    yes = norm("meta_value") == "yes"
    wide = current_values(meta).groupBy("object_id").agg(
        F.max(F.when(own & (key == "lapp_id"), True)).alias("_is_application"),
        F.coalesce(F.max((key == "is_archived") & yes), F.lit(False)).alias("_archived"),
        F.max(F.when(own & (key == "kyc_verified") & yes, F.col("stamp"))).alias("kyc_completed_dt"),
        F.max("stamp").alias("dataset_timestamp"),
        *[F.max(F.when(own & (key == k), F.coalesce("meta_value", F.lit("")))).alias(k) for k in sorted(keys)])
    return wide.filter("_is_application")


# Columns that follow the attributes even where these are missing.
OVERWRITTEN = ("lapp_id", "lan_id", "process_id", "current_status", "is_archived", "relationship_manager",
               "dataset_timestamp")
# 1 or 0 where the attribute exists, else as stored.
FLAGS = {"bank_statement_read": "read_bank_statement", "auto_approval": "auto_approval", "auto_reject": "auto_rejection_rule"}


def application_table(meta: DataFrame, log: DataFrame, sublan: DataFrame, collection: DataFrame,
                      accounts: DataFrame, queue: DataFrame, stored: DataFrame) -> DataFrame:
    """The application table, with the columns of ``stored``: every unarchived application of ``meta``
    rebuilt, and the stored rows of all others."""
    keys = {key for _, key, _, _ in APPLICATION_FIELDS} | set(CLEAN_KEYS) | {
        "lan_id", "lapp_status", "lapp_status_label", "relationship_manager", "lapp_datetime"}
    wide = attribute_pivot(meta, keys).filter("NOT _archived")
    rejected = norm(cut("lapp_stage", 50)) == "rejected"
    own = typed_fields(
        wide, *[_field(*field) for field in APPLICATION_FIELDS],
        F.coalesce(cut("lan_id", 50), F.lit("")).alias("lan_id"),
        F.coalesce("lapp_status", F.lit("")).alias("current_status"), F.lit("no").alias("is_archived"),
        blank_to_null("relationship_manager").alias("relationship_manager"),
        F.when(rejected, blank_to_null(cut("lapp_status_label", 100))).alias("rejected_reason"),
        F.coalesce(parse_ts(F.col("lapp_datetime"), "dd-MM-yyyy HH:mm:ss"), parse_ts(F.col("lapp_datetime"))).alias("lapp_datetime"),
        "kyc_completed_dt", "dataset_timestamp", *[F.col(key).isNotNull().alias(f"_has_{name}") for name, key in FLAGS.items()],
    ).withColumns({name: F.when(F.col(f"_has_{name}"), F.col(name)) for name in FLAGS})
    # Only applications with an operations process meet the checks: the others would share one key.
    processes = ops_process(own, sublan).filter("process_id <> ''").drop("lan_id").join(
        verification_checks(collection).drop("lapp_id"), "process_id", "left")
    rebuilt = own
    for part in (processes, funnel_milestones(log), activity_span(log), outreach_counters(queue), credit_exposure(accounts)):
        rebuilt = rebuilt.join(part, "lapp_id", "left")
    rebuilt = rebuilt.withColumn("process_id", F.coalesce(cut("process_id", 50), F.lit("")))

    def value(name: str) -> Column:
        if name in OVERWRITTEN:
            return F.col(f"new.{name}")
        return F.coalesce(F.col(f"new.{name}"), F.col(f"old.{name}"), *[F.lit(0)] * (name in FLAGS))

    both = rebuilt.alias("new").join(stored.alias("old"), F.col("new.lapp_id") == F.col("old.lapp_id"), "full")
    kept = F.col("new.lapp_id").isNull()
    return both.select(*[F.when(kept, F.col(f"old.{field.name}")).otherwise(value(field.name)).cast(field.dataType)
                         .alias(field.name) for field in stored.schema])


def personal_table(meta: DataFrame) -> DataFrame:
    """Identity, address, bank and business fields of every application of ``meta``."""
    codes = ("home_zipcode", "office_zipcode", "business_zipcode")
    wide = attribute_pivot(meta, {key for _, key, _, _ in PERSONAL_FIELDS} | set(codes))
    return wide.select(F.col("object_id").alias("lapp_id"), *[_field(*field) for field in PERSONAL_FIELDS],
                       *[zipcode(code).alias(code) for code in codes])


ZIPCODES = ("home_zipcode", "office_zipcode", "business_zipcode")
# Columns that become NULL with their attribute. All others keep what is stored when it is missing.
FOLLOWING = ("fathers_name", "mothers_maiden_name", "aadhar_uid", "permanent_address1", "permanent_address2",
             "permanent_city", "permanent_zipcode")


def personal_values(attributes: DataFrame) -> DataFrame:
    """The personal columns of each object from one value a key (the greatest, if there are several).

    NULL stands for a missing attribute, '' for one stored as NULL. ``_current`` tells applications
    that aren't archived.
    """
    key, value = F.col("meta_key"), F.coalesce("meta_value", F.lit(""))
    keys = {field[1] for field in PERSONAL_FIELDS} | {*ZIPCODES, "lapp_id", "is_archived"}
    wide = attributes.filter("coll_id = 'lapp'").groupBy("object_id").agg(
        *[F.max(F.when(key == k, value)).alias(k) for k in sorted(keys)])
    columns = []
    for field in PERSONAL_FIELDS:
        columns.append(_field(*field))
        code = field[0].replace("_city", "_zipcode")
        if code != field[0] and code in ZIPCODES:
            columns.append(zipcode(code).alias(code))
    archived = F.coalesce(norm("is_archived") == "yes", F.lit(False))
    return wide.select(F.col("object_id").alias("lapp_id"), *columns, (F.col("lapp_id").isNotNull() & ~archived).alias("_current"))


def archived_personal(archive: DataFrame) -> DataFrame:
    """The personal table's rows of archived applications, read from their documents."""
    documents = read_documents(archive.filter("object_type = 'lapp'")).filter(F.col("rows").isNotNull())
    values = personal_values(restored_attributes(documents)).drop("_current")
    return documents.select(F.col("object_id").alias("lapp_id")).join(values, "lapp_id", "left")


def refreshed_personal(meta: DataFrame, stored: DataFrame) -> DataFrame:
    """The personal table ``stored`` with the rows of all unarchived applications of ``meta`` brought up to date."""
    new = personal_values(current_values(meta, "lapp")).filter("_current").drop("_current")
    both = new.alias("new").join(stored.alias("old"), F.col("new.lapp_id") == F.col("old.lapp_id"), "full")
    kept = F.col("new.lapp_id").isNull()

    def value(name: str) -> Column:
        if name in FOLLOWING:
            return F.when(kept, F.col(f"old.{name}")).otherwise(F.col(f"new.{name}"))
        return F.coalesce(F.col(f"new.{name}"), F.col(f"old.{name}"))

    return both.select(*[value(name).alias(name) for name in new.columns])


def publish_personal(spark: SparkSession, table_dir: str, meta: DataFrame, archive: DataFrame) -> int:
    """Write the next version of the personal table; the first starts from the archived documents."""
    return sinks.publish(spark, table_dir, lambda current: refreshed_personal(
        meta, archived_personal(archive) if current is None else current))


# The tables that application_table takes after the attributes.
OTHER_TABLES = ("process_turnaround", "sublan", "sublan_collection", "credit_accounts", "callcenter_queue",
                "all_apps_dataset")


def application_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide application table: plain, typed and derived fields, funnel times, checks,
    exposure and outreach counts, one row per application."""
    return application_table(*[read_table(spark, tables_dir, name) for name in ("lapp_meta", *OTHER_TABLES)])


def application_personal_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal table: identity, address, bank and business fields per application."""
    return personal_table(read_table(spark, tables_dir, "lapp_meta"))


def application_personal_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal table after a refresh: current applications, and archived ones as their documents state them."""
    return refreshed_personal(read_table(spark, tables_dir, "lapp_meta"),
                              archived_personal(read_table(spark, tables_dir, "object_archive")))
