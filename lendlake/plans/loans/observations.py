"""The loan x month observation table, the loan snapshot and the older rule set.

Assembles the monthly ledger measures, the daily dues roll-ups (with grace), buckets, terms
as of each month, status, bounces, the last debit outcome and the loan's static, mandate and
closure terms into one wide row per loan month. All parts derive from the same per-day
ledger sums and are joined on (sublan_id, obs_month); static parts join on sublan_id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake import LEDGER_AS_OF
from lendlake.functions.money import from_cents
from lendlake.plans.loans import daily, monthly, reports, terms
from lendlake.plans.loans.calendar import spine_parts
from lendlake.plans.loans.ledger import clean_ledger, ledger_days
from lendlake.session import materialize
from lendlake.sources.tables import read_table

KEY = ["sublan_id", "obs_month"]


def _previous_month(closing: str) -> Column:
    """What the loan closed its previous month with; 0 in its first month."""
    months = Window.partitionBy("sublan_id").orderBy("obs_month")
    return F.coalesce(F.lag(closing).over(months), F.lit(0)).cast("decimal(22,2)")


def monthly_observations(clean: DataFrame, sublan: DataFrame, collection: DataFrame, schemes: DataFrame,
                         lapp_meta: DataFrame, as_of: date = LEDGER_AS_OF, legacy: bool = False) -> DataFrame:
    """One wide row per loan month.

    Months are joined in as many tasks as their spines need, first by loan and month, then by loan.
    """
    sums = materialize(ledger_days(clean))
    parts = spine_parts(sums, as_of)
    days = sums.repartition(parts, "sublan_id")
    months = materialize(monthly.month_ledger(days, as_of)).repartition(parts, "sublan_id")
    roll = materialize(daily.month_rollup_state(daily.daily_state(days, as_of, legacy=legacy, sparse=True)))
    roll = roll.repartition(parts, "sublan_id")
    grace = daily.grace_dpd(roll)
    opening = F.col("c_principal") - F.col("m_principal")
    t = months.select(
        *KEY, "obs_start", "obs_end", from_cents(opening, 22).alias("opening_principal"),
        *[from_cents(f"c_{c}", 22).alias(f"cum_{c}") for c in (
            "processing_fees", "bpi", "insurance_fees", "foreclosure_fees", "other_interest")],
        *monthly.balance_columns(), *monthly.flow_columns(), *monthly.milestone_columns(), *monthly.moratorium_columns(),
        *monthly.status_columns(), *monthly.bounce_columns(), *monthly.split_columns(), "terms_leg.v.*").repartition(parts, *KEY)
    monthly_parts = [
        roll.select(*KEY, *daily.rollup_columns(), *daily.grace_columns()),
        daily.dpd_buckets(grace).select(*KEY, F.col("dpd_bucket").alias("dpd"), "previous_dpd", "dpd_movement"),
        daily.relevant_principal(monthly.instalment_split(months), grace, parts),
        monthly.last_debit_outcome(clean, months, parts),
    ]
    for p in monthly_parts:
        t = t.join(p, KEY, "left")
    static = terms.static_terms(sublan, schemes, lapp_meta)
    mandate = terms.mandate_terms(sublan, collection).drop("nach_id")
    closure = reports.closure_details(clean).select("sublan_id", "closure_mode", "closure_amount")
    t = (t.repartition(parts, "sublan_id").join(static, "sublan_id", "left").join(mandate, "sublan_id", "left")
         .join(closure, "sublan_id", "left"))
    end = F.when(F.col("product_or_scheme") == "product",
                 F.coalesce(F.col("instalment_end_date"), F.col("_end_by_tenure")))
    return t.withColumns({
        "loan_end_date": end,
        "loan_end_date_label": F.date_format(end, "dd MMMM, yyyy"),
        "loan_advance_instalments": F.col("sublan_advance_instalments"),
        "closing_dues_account": F.col("closing_all_dues").cast("decimal(22,2)"),
        "cum_principal_receipt_count": F.lit(0),
        "fees_income_insurance": F.lit(None).cast("decimal(22,2)"),
        "opening_instalment_principal": _previous_month("closing_instalment_principal"),
        "opening_instalment_interest": _previous_month("closing_instalment_interest"),
    }).drop("_end_by_tenure")


OBSERVATION_COLUMNS = (
    "lapp_id", "loan_id", "lan_id", "customer_id", "sublan_id", "nbfc", "product_or_scheme", "product_category",
    "obs_start", "obs_end", "obs_month", "sublan_loan_tenure", "sublan_loan_interest_rate", "sublan_loan_amount",
    "sublan_setup_date", "sublan_advance_instalments", "sublan_dealer_code", "sublan_instalment_method",
    "sublan_virtual_account", "sublan_loan_end_date", "sublan_loan_end_date_label", "loan_amount", "loan_tenure",
    "interest_rate", "loan_status", "final_loan_status", "loan_city_label", "loan_product", "loan_product_label",
    "bureau_account_type", "closing_principal", "cum_bank_receipts", "bank_receipts", "last_bank_receipt_date",
    "cum_excess_amount", "cum_processing_fees", "cum_bpi", "cum_insurance_fees", "cum_foreclosure_fees",
    "cum_other_interest", "cum_instalment", "cum_instalment_interest", "cum_instalment_principal",
    "cum_late_payment_fees", "cum_penalty_interest", "cum_penalty_dues", "penalty_dues", "moratorium_month",
    "instalment", "instalment_interest", "instalment_principal", "closing_dues_account", "opening_primary_dues",
    "opening_instalment", "opening_instalment_principal", "opening_instalment_interest", "opening_penalty_dues", "opening_all_dues", "knocked_off", "closing_all_dues",
    "closing_penalty_dues", "closing_instalment_principal", "closing_instalment_interest", "closing_primary_dues",
    "relevant_principal", "dpd_days", "dpd_movement", "dpd", "previous_dpd", "loan_line_utilized",
    "pending_disbursal", "loan_line_available", "first_loan_line_utilization_date", "cum_loan_line_utilized",
    "cum_principal_receipt_count", "sanction_date", "first_instalment_month", "instalment_start_date",
    "first_bounce_month", "loan_closed_date", "no_of_bounces", "cum_no_of_bounces", "loan_end_date",
    "loan_end_date_label", "loan_advance_instalments", "loan_end_use", "hypothecation", "dealer_code", "nach_status",
    "nach_umrn", "nach_mandate_id", "disbursal_beneficiary", "instalments_left", "instalments_total",
    "next_instalment_date", "next_instalment_due_date", "next_instalment_amount", "instalment_end_date",
    "closure_mode", "interest_income_dealer", "interest_income_bpi", "interest_income_days", "fees_income_pf",
    "fees_income_foreclosure", "interest_income_monthly_interest", "opening_principal", "closure_amount",
    "bounce_month", "last_nach_status", "last_nach_date", "moratorium", "previous_instalment", "nach_max_amount",
    "nach_process", "processing_fees", "nach_frequency", "dealer_discount", "eom_dpd_days",
    "eom_closing_instalment_principal", "eom_closing_principal", "agreement_process", "agreement_created_date",
)


def _tables(spark: SparkSession, tables_dir: str):
    return (clean_ledger(read_table(spark, tables_dir, "loan_entries")), read_table(spark, tables_dir, "sublan"),
            read_table(spark, tables_dir, "sublan_collection"), read_table(spark, tables_dir, "loan_scheme"),
            read_table(spark, tables_dir, "lapp_meta"))


def loan_monthly_observations(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """The loan x month observation table for all loans."""
    return monthly_observations(*_tables(spark, tables_dir), as_of=as_of).select(*OBSERVATION_COLUMNS)


def loan_monthly_observations_legacy(spark: SparkSession, tables_dir: str,
                                     as_of: date = LEDGER_AS_OF) -> DataFrame:
    """The observation table under the older rules: no penalty waiver, three dues accounts."""
    return monthly_observations(*_tables(spark, tables_dir), as_of=as_of, legacy=True).select(*OBSERVATION_COLUMNS)


def snapshot(obs: DataFrame) -> DataFrame:
    """The latest month row of every loan."""
    w = Window.partitionBy("sublan_id").orderBy(F.col("obs_month").desc())
    return obs.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def loan_snapshot(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """The loan dataset: one wide row per loan, its latest observation month."""
    return snapshot(loan_monthly_observations(spark, tables_dir, as_of))
