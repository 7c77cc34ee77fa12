"""Portfolio reports for finance: asset quality by lending partner, and the cash that loans are due to pay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake import LEDGER_AS_OF
from lendlake.functions.text import blank_to_null
from lendlake.plans.loans.daily import loan_grace_dpd
from lendlake.plans.loans.monthly import month_ledger_from_table
from lendlake.plans.loans.terms import lending_partner
from lendlake.sources.tables import read_table

# Quality classes by the most days past due they allow.
QUALITY_CLASSES = (("Standard", 30), ("SMA1", 60), ("SMA2", 90), ("SubStandard", 365))
WORST_CLASS = "Doubtful"


def loan_quality(dpd_days: str) -> Column:
    quality = F.lit(WORST_CLASS)
    for name, most in reversed(QUALITY_CLASSES):
        quality = F.when(F.col(dpd_days) <= most, F.lit(name)).otherwise(quality)
    return quality


def asset_quality(grace: DataFrame, partners: DataFrame) -> DataFrame:
    """Loans and principal in each quality class, per month and lending partner.

    Loans without a partner form one group. Sums are partial on the map side, so its size costs nothing.
    """
    classes = (grace.join(partners, "sublan_id", "left")
               .groupBy("obs_month", blank_to_null("nbfc").alias("nbfc"), loan_quality("dpd_days").alias("loan_quality"))
               .agg(F.count("*").alias("loans"), F.sum("closing_principal").cast("decimal(38,2)").alias("principal")))
    total = F.sum("principal").over(Window.partitionBy("obs_month", "nbfc"))
    return classes.withColumn("principal_share", F.when(total != 0, F.col("principal").cast("double") / total.cast("double")))


def asset_quality_report(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Monthly asset quality per lending partner, for provisioning and regulatory returns."""
    return asset_quality(loan_grace_dpd(spark, tables_dir, as_of), lending_partner(read_table(spark, tables_dir, "sublan")))


def scheduled_instalments(months: DataFrame, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """What live loans are due to pay in each month after ``as_of``, by their latest terms.

    A schedule has one instalment a month from its next due date on. Loans whose terms lack the number,
    amount or date of their instalments have none.
    """
    last = months.groupBy("sublan_id").agg(F.max_by(F.struct("terms_leg.v.*", "closed_leg_first"), "obs_month").alias("t"))
    first_due = F.trunc("next_instalment_due_date", "month")
    loans = last.select("t.*").filter(F.col("closed_leg_first").isNull() & (F.col("instalments_left") > 0)).select(
        F.greatest(first_due, F.add_months(F.trunc(F.lit(as_of), "month"), 1)).alias("first"),
        F.add_months(first_due, F.col("instalments_left") - 1).alias("last"), F.col("next_instalment_amount").alias("amount"))
    return (loans.filter("first <= last AND first IS NOT NULL AND last IS NOT NULL AND amount IS NOT NULL")
            .select("amount", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("due"))
            .groupBy(F.date_format("due", "yyyyMM").alias("due_month"))
            .agg(F.count("*").alias("loans"), F.sum("amount").cast("decimal(38,2)").alias("expected_amount")))


def collection_forecast(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Instalments that live loans are scheduled to pay in each coming month, for liquidity planning."""
    return scheduled_instalments(month_ledger_from_table(spark, tables_dir, as_of, ("current_meta",)), as_of)
