"""Monthly ledger measures per loan: flows, to-date balances, milestones, terms and status.

Everything is derived from the per-day ledger sums in one plan:

1. day rows are shuffled once by loan; a loan window attaches its first date and horizon;
2. day rows up to the horizon are summed per month (the in-month flows);
3. the month spine is left-joined to them, and running windows over the loan's months turn
   flows into to-date balances, running minima into first-seen dates and a running maximum
   of ``(id, value)`` into the as-of state of marker legs (highest id wins).

The per-loan windows hold one row per month of a loan's life, so their size is bounded by
the calendar, not by how many legs a loan has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake import LEDGER_AS_OF
from lendlake.plans.loans.calendar import loan_days, spine_parts, with_bounds
from lendlake.plans.loans.ledger import (
    DAY_COLUMNS, MEASURE_NAMES, clean_ledger, ledger_days, loan_legs,
)
from lendlake.functions.money import from_cents
from lendlake.sources.tables import read_table

D22 = T.DecimalType(22, 2)
D32 = T.DecimalType(32, 2)


def _month_w():
    return Window.partitionBy("sublan_id").orderBy("obs_month")


def _running():
    return _month_w().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _loan_w():
    return Window.partitionBy("sublan_id")


def month_ledger(days: DataFrame, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Loan x month rows with in-month sums (``m_*``), to-date sums (``c_*``) and markers.

    Months with legs are summed from the day rows; each such month then expands into itself
    plus the quiet months up to the next one (or the horizon's month), so the month spine is
    generated in place, without a join. End-of-month moratorium due months come with the day
    rows.
    """
    loan = Window.partitionBy("sublan_id")
    bounded = with_bounds(days, as_of).withColumn("final_status_leg", F.max("status_leg").over(loan))
    counted = F.col("entry_date") <= F.col("horizon")
    # The first day is kept even past the horizon, with nothing counted, so a loan whose
    # horizon precedes its first entry still has its one month.
    rows = bounded.filter(counted | (F.col("entry_date") == F.col("first_date")))

    def c(name: str, zero=None):
        return F.when(counted, F.col(name)).otherwise(zero)

    zero = F.lit(0).cast("long")
    aggs = [F.sum(c(m, zero)).alias(f"m_{m}") for m in MEASURE_NAMES]
    aggs += [
        F.sum(c("bounce_legs", zero)).alias("m_bounce_legs"),
        F.max(c("moratorium_interest", F.lit(0))).alias("m_moratorium_interest"),
        F.min(c("sanction_date")).alias("m_sanction_date"),
        F.min(c("first_loan_line_utilization_date")).alias("m_first_util_date"),
        F.max(c("last_bank_receipt_date")).alias("m_last_bank_receipt_date"),
        F.min(c("instalment_start_date")).alias("m_instalment_start_date"),
        F.min(c("first_bounce_date")).alias("m_first_bounce_date"),
        F.min(c("closed_leg_first")).alias("m_closed_leg_first"),
        F.max(c("status_leg")).alias("m_status_leg"),
        F.max(c("terms_leg")).alias("m_terms_leg"),
        F.first("first_date").alias("first_date"), F.first("horizon").alias("horizon"),
        F.first("eom_months").alias("eom_months"), F.first("final_status_leg").alias("final_status_leg"),
    ]
    flows = rows.groupBy("sublan_id", F.trunc("entry_date", "month").alias("_m")).agg(*aggs)
    last_month = F.greatest(F.trunc("first_date", "month"), F.trunc("horizon", "month"))
    nxt = F.lead("_m", 1).over(Window.partitionBy("sublan_id").orderBy("_m"))
    flows = flows.withColumn("_until", F.coalesce(F.add_months(nxt, -1), last_month))
    gen = flows.select("*", F.posexplode(F.sequence("_m", "_until", F.expr("interval 1 month"))).alias("_pos", "obs_start"))
    first = F.col("_pos") == 0
    carried = [f"m_{m}" for m in MEASURE_NAMES] + ["m_bounce_legs", "m_moratorium_interest"]
    markers = ["m_sanction_date", "m_first_util_date", "m_last_bank_receipt_date", "m_instalment_start_date",
               "m_first_bounce_date", "m_closed_leg_first", "m_status_leg", "m_terms_leg"]
    months = gen.select(
        "sublan_id", F.date_format("obs_start", "yyyyMM").alias("obs_month"), "obs_start",
        F.least(F.last_day("obs_start"), F.col("horizon")).alias("obs_end"), "final_status_leg",
        *[F.when(first, F.col(m)).otherwise(F.lit(0)).cast("long").alias(m) for m in carried],
        *[F.when(first, F.col(m)).alias(m) for m in markers],
        F.array_contains("eom_months", F.col("obs_start")).cast("int").alias("eom_due"),
    )

    running = {f"c_{m}": F.sum(f"m_{m}").over(_running()) for m in MEASURE_NAMES}
    running.update({
        "c_bounce_legs": F.sum("m_bounce_legs").over(_running()).cast("long"),
        "sanction_date": F.min("m_sanction_date").over(_running()),
        "first_loan_line_utilization_date": F.min("m_first_util_date").over(_running()),
        "last_bank_receipt_date": F.max("m_last_bank_receipt_date").over(_running()),
        "instalment_start_date": F.min("m_instalment_start_date").over(_running()),
        "first_bounce_date": F.min("m_first_bounce_date").over(_running()),
        "closed_leg_first": F.min("m_closed_leg_first").over(_running()),
        "status_leg": F.max("m_status_leg").over(_running()),
        "terms_leg": F.max("m_terms_leg").over(_running()),
        "moratorium_month": F.when((F.col("m_moratorium_interest") == 1) | (F.col("eom_due") == 1), 1).otherwise(0),
    })
    months = months.withColumns(running)
    return months.withColumn("moratorium", F.max("moratorium_month").over(_loan_w()))


def month_ledger_from_table(spark: SparkSession, tables_dir: str,
                            as_of: date = LEDGER_AS_OF, more: tuple[str, ...] = ()) -> DataFrame:
    """The month ledger from the columns every job needs and ``more`` of them."""
    return month_ledger(loan_days(spark, tables_dir, (*DAY_COLUMNS, *more), as_of), as_of)


def _d22(c: str | Column) -> Column:
    return from_cents(c, 22)


# --------------------------------------------------------------------------------------------
# Column groups of the monthly observation table.

KEY = ("sublan_id", "obs_month")


def month_balances(months: DataFrame) -> DataFrame:
    return months.select(
        *KEY, "obs_end",
        _d22("m_inst").alias("instalment"),
        _d22("m_bank_receipts").alias("bank_receipts"),
        _d22("c_principal").alias("closing_principal"),
    )


def flow_columns() -> list[Column]:
    return [_d22(f"m_{c}").alias(c) for c in (
        "loan_line_utilized", "bank_receipts", "processing_fees", "interest_income_dealer",
        "interest_income_bpi", "interest_income_days", "interest_income_monthly_interest",
        "fees_income_pf", "fees_income_foreclosure")]


def period_flows(months: DataFrame) -> DataFrame:
    return months.select(*KEY, *flow_columns())


def balance_columns() -> list[Column]:
    penalty = F.col("c_late_payment_fees") + F.col("c_penalty_interest")
    return [
        _d22("c_loan_amount").alias("loan_amount"),
        _d22("c_loan_line_utilized").alias("cum_loan_line_utilized"),
        _d22("c_pending_disbursal").alias("pending_disbursal"),
        _d22("c_loan_line_available").alias("loan_line_available"),
        _d22("c_bank_receipts").alias("cum_bank_receipts"),
        _d22("c_excess_amount").alias("cum_excess_amount"),
        _d22("c_late_payment_fees").alias("cum_late_payment_fees"),
        _d22("c_penalty_interest").alias("cum_penalty_interest"),
        _d22(penalty).alias("cum_penalty_dues"),
        _d22(F.coalesce(penalty - F.lag(penalty, 1).over(_month_w()), F.lit(0).cast("long"))).alias("penalty_dues"),
    ]


def cumulative_balances(months: DataFrame) -> DataFrame:
    return months.select(*KEY, *balance_columns())


def milestone_columns() -> list[Column]:
    return [
        *[F.col(c) for c in ("sanction_date", "first_loan_line_utilization_date", "last_bank_receipt_date",
                             "instalment_start_date")],
        F.date_format("instalment_start_date", "yyyyMM").alias("first_instalment_month"),
        F.date_format("first_bounce_date", "yyyyMM").alias("first_bounce_month"),
        F.col("closed_leg_first.v").alias("loan_closed_date"),
    ]


def milestones(months: DataFrame) -> DataFrame:
    return months.select(*KEY, *milestone_columns())


def split_columns() -> list[Column]:
    zero = F.lit(0).cast("long")
    billed = F.col("m_inst") != 0
    parts = {"instalment": F.col("m_inst"),
             "instalment_interest": F.when(billed, F.col("m_inst_interest")).otherwise(zero),
             "instalment_principal": F.when(billed, F.col("m_inst_principal")).otherwise(zero)}
    return [
        *[_d22(part).alias(name) for name, part in parts.items()],
        *[from_cents(F.sum(part).over(_running()), 32).alias(f"cum_{name}") for name, part in parts.items()],
        _d22(F.coalesce(F.lag("m_inst", 1).over(_month_w()), zero)).alias("previous_instalment"),
    ]


def instalment_split(months: DataFrame) -> DataFrame:
    return months.select(*KEY, *split_columns())


def moratorium_columns() -> list[Column]:
    return [F.col(c).cast("int").alias(c) for c in ("moratorium_month", "moratorium")]


def moratorium_flags(months: DataFrame) -> DataFrame:
    return months.select(*KEY, *moratorium_columns())


def terms_as_of(months: DataFrame) -> DataFrame:
    """Terms from the highest-id terms document dated on or before each month end.

    The document is parsed strictly: a truncated one yields NULL in every field.
    """
    return months.select(*KEY, "terms_leg.v.*")


def status_columns() -> list[Column]:
    return [F.col("status_leg.v").alias("loan_status"), F.col("final_status_leg.v").alias("final_loan_status")]


def status_history(months: DataFrame) -> DataFrame:
    return months.select(*KEY, *status_columns())


def bounce_columns() -> list[Column]:
    return [
        F.when(F.col("m_bounce_legs") > 0, 1).otherwise(0).cast("int").alias("bounce_month"),
        F.col("m_bounce_legs").cast("long").alias("no_of_bounces"),
        F.col("c_bounce_legs").cast("long").alias("cum_no_of_bounces"),
    ]


def bounce_metrics(months: DataFrame) -> DataFrame:
    return months.select(*KEY, *bounce_columns())


def last_debit_outcome(clean: DataFrame, months: DataFrame, parts: int) -> DataFrame:
    """Outcome of the month's last direct-debit presentation (greatest NACH Update txn id).

    Only direct-debit transactions are grouped and shuffled. They are joined to months in ``parts`` tasks.
    """
    legs = loan_legs(clean).filter(F.col("norm_txn_set") == "nach update")
    is_outcome = (F.col("norm_head").isin("bank", "nach", "not presented")
                  | F.col("norm_account").isin("loan account excess", "loan account returns"))
    txn_flags = legs.repartition(parts, "sublan_id", "txn_set_id").groupBy("sublan_id", "txn_set_id").agg(
        F.max(F.when(is_outcome & (F.col("norm_entry_set") == "bounce"), 1)).alias("bounce"),
        F.max(F.when(is_outcome & F.col("norm_entry_set").isin(
            "nach not presented", "drawdown nach not presented"), 1)).alias("not_presented"),
        F.max(F.when(is_outcome, 1)).alias("outcome"),
    )
    spine = months.select("sublan_id", "obs_month", "obs_end").repartition(parts, "sublan_id", "obs_month")
    last = (
        legs.groupBy("sublan_id", "entry_date").agg(F.max("txn_set_id").alias("txn_set_id"))
        .withColumn("obs_month", F.date_format("entry_date", "yyyyMM"))
        .join(spine, ["sublan_id", "obs_month"])
        .filter(F.col("entry_date") <= F.col("obs_end"))
        .groupBy("sublan_id", "obs_month")
        .agg(F.max(F.struct("txn_set_id", "entry_date")).alias("t"))
        .select("sublan_id", "obs_month", F.col("t.txn_set_id").alias("txn_set_id"),
                F.col("t.entry_date").alias("last_nach_date"))
        .join(txn_flags, ["sublan_id", "txn_set_id"], "left")
    )
    status = (F.when(F.col("bounce") == 1, "Bounce")
              .when(F.col("not_presented") == 1, "Not Presented")
              .when(F.col("outcome") == 1, "success"))
    return spine.join(last, ["sublan_id", "obs_month"], "left").select(
        "sublan_id", "obs_month", status.alias("last_nach_status"), "last_nach_date")


# --------------------------------------------------------------------------------------------
# Query entry points over a folder of tables.

def _months(spark: SparkSession, tables_dir: str, as_of: date, *more: str) -> DataFrame:
    return month_ledger_from_table(spark, tables_dir, as_of, more)


def loan_month_balances(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """What was billed, what was received and the principal outstanding per loan month."""
    return month_balances(_months(spark, tables_dir, as_of))


def loan_period_flows(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """In-month utilisation, receipts, fees and income by kind per loan month."""
    return period_flows(_months(spark, tables_dir, as_of))


def loan_cumulative_balances(spark: SparkSession, tables_dir: str,
                             as_of: date = LEDGER_AS_OF) -> DataFrame:
    """To-date balances per loan month end."""
    return cumulative_balances(_months(spark, tables_dir, as_of))


def loan_milestones(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """First and last milestone dates known at each month end."""
    return milestones(_months(spark, tables_dir, as_of))


def loan_instalment_split(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Monthly instalment split into interest and principal with running totals."""
    return instalment_split(_months(spark, tables_dir, as_of))


def loan_moratorium_flags(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Moratorium months of each loan and whether it ever had one."""
    return moratorium_flags(_months(spark, tables_dir, as_of, "due_date"))


def loan_terms_as_of(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Loan terms valid at each month end from the latest terms document."""
    return terms_as_of(_months(spark, tables_dir, as_of, "current_meta"))


def loan_status_history(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Status at each month end and the final status; the highest id wins."""
    return status_history(_months(spark, tables_dir, as_of))


def loan_bounce_metrics(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Bounce legs per loan month, running count and bounce-month flag."""
    return bounce_metrics(_months(spark, tables_dir, as_of))


def loan_last_debit_outcome(spark: SparkSession, tables_dir: str,
                            as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Outcome and date of the last direct-debit presentation in each loan month."""
    legs = read_table(spark, tables_dir, "loan_entries")
    clean = clean_ledger(legs, (*DAY_COLUMNS, "txn_set_id"))
    parts = spine_parts(legs, as_of)
    months = month_ledger(ledger_days(clean).repartition(parts, "sublan_id"), as_of)
    return last_debit_outcome(clean, months, parts)
