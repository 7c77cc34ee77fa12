"""Month and day spines of every loan.

A loan lives from its earliest value date to its horizon: the latest value date of a
``closed`` leg, or the observation date when it never closed. The month spine has one row per
calendar month of that life, cut at the horizon; the day spine one row per day.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake import LEDGER_AS_OF
from lendlake.plans.loans.ledger import DAY_COLUMNS, clean_ledger, ledger_days
from lendlake.sources.tables import read_table


def loan_bounds(days: DataFrame, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """(sublan_id, first_date, horizon) from the per-day ledger sums."""
    return days.groupBy("sublan_id").agg(
        F.min("entry_date").alias("first_date"),
        F.coalesce(F.max(F.when(F.col("closed_leg") == 1, F.col("entry_date"))),
                   F.lit(as_of)).alias("horizon"),
    )


# Rows of loan spines that one task sorts at a time: a few hundred MB of memory.
ROWS_PER_TASK = 250_000


def spine_parts(legs: DataFrame, as_of: date = LEDGER_AS_OF, every_day: bool = False) -> int:
    """The number of parts in which the spines of all loans have about ``ROWS_PER_TASK`` rows each.

    The spines' rows are estimated from ``legs``, any rows with loan and value date: one for each of
    them and, if not ``every_day``, three for each month.
    """
    last_day = F.greatest(F.max("entry_date"), F.lit(as_of))
    life = F.coalesce(F.datediff(last_day, F.min("entry_date")), F.lit(0))
    loans = legs.groupBy("sublan_id").agg((F.count("*") + (life if every_day else life / 10)).alias("rows"))
    rows = loans.agg(F.sum("rows")).first()[0] or 0
    return max(legs.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def deal_by_loan(days: DataFrame, legs: DataFrame, as_of: date = LEDGER_AS_OF, every_day: bool = False) -> DataFrame:
    """``days`` shuffled by loan into as many parts as the spines of ``legs`` need.

    A day row grows into a stretch of its loan's spine, so the size of what is shuffled says little
    about the memory its task needs.
    """
    return days.repartition(spine_parts(legs, as_of, every_day), "sublan_id")


def loan_days(spark: SparkSession, tables_dir: str, columns: tuple[str, ...], as_of: date = LEDGER_AS_OF,
              every_day: bool = False) -> DataFrame:
    """The per-day ledger sums of a folder's ledger, dealt out by loan for the spines built on them."""
    legs = read_table(spark, tables_dir, "loan_entries")
    return deal_by_loan(ledger_days(clean_ledger(legs, columns)), legs, as_of, every_day)


def with_bounds(days: DataFrame, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Attach first_date and horizon to every day row with a loan-partitioned window.

    A window instead of a join: the day rows are shuffled once by loan, and the month and day
    aggregations that follow reuse that partitioning.
    """
    w = Window.partitionBy("sublan_id")
    cols = {
        "first_date": F.min("entry_date").over(w),
        "horizon": F.coalesce(F.max(F.when(F.col("closed_leg") == 1, F.col("entry_date"))).over(w),
                              F.lit(as_of)),
    }
    if "eom_due_months" in days.columns:
        # Months (first days) named as due months by end-of-month moratorium legs of the loan.
        cols["eom_months"] = F.array_distinct(F.flatten(F.collect_list("eom_due_months").over(w)))
    return days.withColumns(cols)


def month_spine(bounds: DataFrame) -> DataFrame:
    """One row per loan and month: obs_month 'yyyyMM', obs_start, obs_end (cut at the horizon)."""
    first_month = F.trunc("first_date", "month")
    last_month = F.greatest(first_month, F.trunc("horizon", "month"))
    return (
        bounds.select("sublan_id", "horizon",
                      F.explode(F.sequence(first_month, last_month, F.expr("interval 1 month")))
                      .alias("obs_start"))
        .select(
            "sublan_id",
            F.date_format("obs_start", "yyyyMM").alias("obs_month"),
            "obs_start",
            F.least(F.last_day("obs_start"), F.col("horizon")).alias("obs_end"),
        )
    )


def day_spine(bounds: DataFrame) -> DataFrame:
    """One row per loan and day from the first value date to the horizon, numbered from 1."""
    last_day = F.greatest(F.col("first_date"), F.col("horizon"))
    return (
        bounds.select("sublan_id", F.posexplode(F.sequence("first_date", last_day)).alias("pos", "obs_date"))
        .select(
            "sublan_id", "obs_date",
            F.date_format("obs_date", "yyyyMM").alias("obs_month"),
            (F.col("pos") + 1).cast("int").alias("day_num"),
        )
    )


def loan_month_calendar(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Each loan's month spine from its first ledger entry to its horizon."""
    days = ledger_days(clean_ledger(read_table(spark, tables_dir, "loan_entries"), DAY_COLUMNS))
    return month_spine(loan_bounds(days, as_of))


def loan_day_spine(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Each loan's day spine over the same span, tagged with the month and numbered."""
    days = ledger_days(clean_ledger(read_table(spark, tables_dir, "loan_entries"), DAY_COLUMNS))
    return day_spine(loan_bounds(days, as_of))
