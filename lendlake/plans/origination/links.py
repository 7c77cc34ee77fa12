"""Application facts from other stores: loans, verification checks, call queue, bureau lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.dates import parse_ts
from lendlake.functions.text import NUMERIC_PREFIX, cut, is_blank, norm, norm_r
from lendlake.operators.eav import pivot_values
from lendlake.sources.tables import read_table

# Bureau account types counted as housing loans and as credit cards (compared lower-cased,
# trailing blanks removed).
HOUSING_TYPES = ("Housing Loan", "Microfinance – Housing Loan", "Microfinance Housing Loan")
CARD_TYPES = ("Credit Card", "Non-Funded Credit Facility", "Kisan Credit Card", "Secured Credit Card",
              "Corporate Credit Card", "Loan on Credit Card")

CHECKS = ("bv", "cpv_office", "cpv_resi")


def ops_process(apps: DataFrame, sublan: DataFrame) -> DataFrame:
    """Each disbursed application's active operations process, via its loan account.

    ``apps`` has lapp_id and lan_id.
    """
    loans = pivot_values(sublan.filter((F.col("coll_id") == "sublan") & (F.col("coll_type") == "core")),
                         {k: F.col("meta_key") == k for k in ("lan_id", "ops_process", "ops_process_id")})
    active = loans.filter(norm("ops_process") == "active").groupBy("lan_id").agg(
        F.max("ops_process_id").alias("_pid"))
    a = apps.filter(~is_blank("lan_id")).select("lapp_id", "lan_id")
    return a.join(active, "lan_id", "left").select(
        "lapp_id", "lan_id", F.coalesce("_pid", F.lit("")).alias("process_id"))


def verification_checks(collection: DataFrame) -> DataFrame:
    rows = collection.filter(F.col("coll_type").isin(list(CHECKS)))
    value = F.when(~is_blank("meta_value"), F.col("meta_value"))
    aggs = [F.max("reference_id").alias("lapp_id")]
    for c in CHECKS:
        aggs += [F.max(F.when(F.col("meta_key") == f"{c}_{k}", value)).alias(f"_{c}_{k}")
                 for k in ("created_date", "closed_date", "vendor")]
    g = rows.groupBy("object_id").agg(*aggs)
    out = [F.col("object_id").alias("process_id"), "lapp_id"]
    for c in CHECKS:
        out += [parse_ts(F.col(f"_{c}_created_date")).alias(f"{c}_init_dt"),
                parse_ts(F.col(f"_{c}_closed_date")).alias(f"{c}_done_dt"),
                cut(f"_{c}_vendor", 100).alias(f"{c}_vendor")]
    return g.select(*out)


def outreach_counters(queue: DataFrame) -> DataFrame:
    q = queue.filter(F.col("object_type") == "lapp").distinct()
    return q.groupBy(F.col("object_id").alias("lapp_id")).agg(
        F.coalesce(F.sum("email_count"), F.lit(0)).cast("long").alias("outbound_email_count"),
        F.coalesce(F.sum("sms_count"), F.lit(0)).cast("long").alias("outbound_sms_count"),
        F.coalesce(F.sum("calling_count"), F.lit(0)).cast("long").alias("outbound_calling_count"),
        F.min("calling_start_date").alias("outbound_calling_start_dt"),
        F.max("calling_end_date").alias("outbound_calling_end_dt"))


def credit_exposure(accounts: DataFrame) -> DataFrame:
    bal_text = F.regexp_extract(F.trim("current_bal"), NUMERIC_PREFIX, 1)
    bal = F.when(bal_text == "", F.lit(0)).otherwise(bal_text.try_cast("decimal(38,10)")).try_cast(T.DecimalType(20, 2))
    a = accounts.filter(~is_blank("current_bal")).withColumns({"_t": norm_r("acct_type"), "_bal": bal})
    hl = F.col("_t").isin([t.lower() for t in HOUSING_TYPES])
    cc = F.col("_t").isin([t.lower() for t in CARD_TYPES])
    d30 = T.DecimalType(30, 2)

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_bal"))), F.lit(0)).cast(d30)

    return accounts.select("lapp_id").distinct().join(
        a.groupBy("lapp_id").agg(
            total(hl).alias("hl_current_outstanding"), total(cc).alias("cc_current_outstanding"),
            total(F.col("_t").isNotNull() & ~hl & ~cc).alias("non_hl_current_outstanding")),
        "lapp_id", "left").select(
        "lapp_id", *[F.coalesce(c, F.lit(0).cast(d30)).alias(c) for c in (
            "hl_current_outstanding", "cc_current_outstanding", "non_hl_current_outstanding")])


# --------------------------------------------------------------------------------------------
# Query entry points.

def application_ops_process(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active operations process of each application with a loan account."""
    from lendlake.plans.origination.attributes import current_values, plain_fields

    apps = plain_fields(current_values(read_table(spark, tables_dir, "lapp_meta"), "lapp"))
    return ops_process(apps, read_table(spark, tables_dir, "sublan"))


def application_verification_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business and field verification times and vendors per process."""
    return verification_checks(read_table(spark, tables_dir, "sublan_collection"))


def application_outreach_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound email, SMS and call counts and calling window of each queued application."""
    return outreach_counters(read_table(spark, tables_dir, "callcenter_queue"))


def application_credit_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bureau outstanding per application: housing loans, credit cards, everything else."""
    return credit_exposure(read_table(spark, tables_dir, "credit_accounts"))
