"""The clean ledger and the per-day ledger sums every loan job starts from.

The ledger is double-entry: one row per leg, legs grouped into entry sets and transactions,
classified by ``head``, ``account`` and ``entry_set``. Classification text arrives with mixed
case and stray blanks, so the clean ledger carries normalised copies (lower-cased, trimmed)
and every rule compares those.

Each leg is kept once (copies share an id). Rows missing an id, a loan, a value date or both
amounts are quarantined with a reason rather than dropped silently.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.money import cents
from lendlake.functions.text import norm
from lendlake.plans.loans.terms import document_terms
from lendlake.sources.tables import SCHEMAS, read_table

LEDGER_COLUMNS = [f.name for f in SCHEMAS["loan_entries"].fields]
ACCOUNT_LEVEL_ID = "lan"  # sublan_id of legs booked on the loan account rather than one loan

# Entry sets whose legs bill a scheduled instalment.
INSTALMENT_SETS = ("monthly instalment", "instalment", "advance emi", "advance instalments",
                   "advance credit")
# Accounts whose to-date debit-minus-credit is the loan's outstanding dues.
DUES_ACCOUNTS = ("loan account dues", "loan account instalment dues", "loan account future dues",
                 "loan account monthly instalment", "loan account prepayment")
# Monthly interest accounts under the interest income head.
MONTHLY_INTEREST_ACCOUNTS = ("monthly interest(emi)", "monthly interest(interest only)",
                             "monthly interest(flat)", "monthly interest(adb)")


def quarantine_reason() -> Column:
    return (
        F.when(F.col("id").isNull(), F.lit("missing id"))
        .when(F.col("sublan_id").isNull(), F.lit("missing sublan_id"))
        .when(F.col("entry_date").isNull(), F.lit("missing entry_date"))
        .when(F.col("debit").isNull() & F.col("credit").isNull(), F.lit("missing amounts"))
    )


# Columns the loan jobs read. Legs sharing an id are identical copies, so a ``distinct`` over
# these columns keeps each leg once; it groups on the values themselves (a hash aggregate),
# which is cheaper than keeping the first of every column per id.
JOB_COLUMNS = ("id", "lan_id", "sublan_id", "entry_date", "due_date", "txn_set", "txn_set_id", "entry_set",
               "head", "account", "subgroup", "debit", "credit", "success_ref", "current_meta")

# What the per-day sums need. Grouping columns are read whether used or not, so jobs that want the
# terms documents or the due dates of a moratorium ask for those columns on top.
DAY_COLUMNS = ("id", "sublan_id", "entry_date", "txn_set", "entry_set", "head", "account", "subgroup",
               "debit", "credit")


# Legs that one task compares and sums at a time: a few hundred MB of memory.
LEGS_PER_TASK = 250_000


def deal_by_day(legs: DataFrame, count: int) -> DataFrame:
    """``legs``, ``count`` of them, shuffled into parts of about ``LEGS_PER_TASK``, each loan's day in one part.

    Copies of a leg meet there, and the sums per loan and day need no further shuffle. The legs of a
    busy loan are spread over its days. Legs read without their value date are dealt out by id.
    """
    day = ("sublan_id", "entry_date")
    parts = max(legs.sparkSession.sparkContext.defaultParallelism, math.ceil(count / LEGS_PER_TASK))
    return legs.repartition(parts, *(day if set(day) <= set(legs.columns) else ("id",)))


def split_ledger(raw: DataFrame, columns: tuple[str, ...] | None = JOB_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): clean legs once each with normalised text; rejects with a reason.

    ``columns`` limits the clean legs to the columns a job reads (all columns when None).
    """
    tagged = raw.withColumn("reject_reason", quarantine_reason())
    quarantined = tagged.filter(F.col("reject_reason").isNotNull())
    kept = tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    if columns is not None:
        kept = kept.select(*columns)
    return with_norms(deal_by_day(kept, raw.count()).distinct()), quarantined


def with_norms(legs: DataFrame) -> DataFrame:
    """``legs`` with a normalised copy of every text column that rules compare."""
    return legs.withColumns({f"norm_{c}": norm(c) for c in NORMALISED if c in legs.columns})


NORMALISED = ("head", "entry_set", "account", "txn_set", "subgroup", "sublan_id")
# Normalised columns used inside the jobs only; the published clean ledger carries the first three.
INTERNAL_NORMS = ("norm_txn_set", "norm_subgroup", "norm_sublan_id")


def clean_ledger(raw: DataFrame, columns: tuple[str, ...] | None = JOB_COLUMNS) -> DataFrame:
    return split_ledger(raw, columns)[0]


def ledger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean ledger: each leg once, declared types, normalised classification text."""
    return clean_ledger(read_table(spark, tables_dir, "loan_entries"), columns=None).drop(*INTERNAL_NORMS)


def loan_ledger_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows the ingest rejects (missing id, loan, value date or both amounts), with the reason."""
    return split_ledger(read_table(spark, tables_dir, "loan_entries"), columns=None)[1]


def write_clean_ledger(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the clean ledger and its quarantine as two tables under ``out_dir``.

    Rows are sorted by loan and value date inside each file (no extra shuffle, so a loan
    with a large share of the ledger does not land in one task), which keeps each loan's
    legs in few row groups for readers that filter by loan.
    """
    clean, quarantined = split_ledger(read_table(spark, tables_dir, "loan_entries"), columns=None)
    quarantined.write.mode("errorifexists").parquet(f"{out_dir}/loan_entries_quarantine")
    (clean.drop(*INTERNAL_NORMS).sortWithinPartitions("sublan_id", "entry_date").write.mode("errorifexists")
     .parquet(f"{out_dir}/loan_entries_clean"))


LEDGER_BUCKETS = 64


def store_ledger(spark: SparkSession, tables_dir: str, table: str, path: str, buckets: int = LEDGER_BUCKETS) -> None:
    """Save the clean ledger as the catalog table ``table``, bucketed by loan, with its files in ``path``.

    Jobs on :func:`stored_ledger` find each leg once and each loan in one bucket, so they neither
    remove copies nor shuffle the ledger. A bucket is written by several tasks, which part a loan
    that holds much of the ledger between them.
    """
    legs = split_ledger(read_table(spark, tables_dir, "loan_entries"), columns=None)[0].select(*LEDGER_COLUMNS)
    bucket = F.pmod(F.hash("sublan_id"), F.lit(buckets))  # as bucketBy deals out rows
    (legs.repartition(4 * buckets, bucket, F.pmod("id", F.lit(4))).write.mode("errorifexists").option("path", path)
     .bucketBy(buckets, "sublan_id").sortBy("sublan_id", "entry_date").saveAsTable(table))


def stored_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The clean ledger of a table written by :func:`store_ledger`, for any job that takes clean legs.

    Joins on loan and day need no shuffle either if ``spark.sql.requireAllClusterKeysForCoPartition`` is
    false. Leave it true where single loans hold much of the ledger, so that their days are dealt out.
    """
    return with_norms(spark.table(table))


def ledger_extract(clean: DataFrame, loan_ids: DataFrame) -> DataFrame:
    """The legs of chosen loans (``loan_ids`` has a sublan_id column): a semi-join, so the
    chosen keys filter the ledger without adding columns or rows."""
    return clean.join(loan_ids.select("sublan_id").distinct(), "sublan_id", "left_semi")


def loan_legs(clean: DataFrame) -> DataFrame:
    """Legs of real loans: the account-level id is left out."""
    return clean.filter(F.col("norm_sublan_id") != ACCOUNT_LEVEL_ID)


# --------------------------------------------------------------------------------------------
# Leg classification. Each measure is a condition on the normalised text and a sign.

def _h(v: str) -> Column:
    return F.col("norm_head") == v


def _a(*v: str) -> Column:
    return F.col("norm_account").isin(list(v)) if len(v) > 1 else F.col("norm_account") == v[0]


def _e(*v: str) -> Column:
    return F.col("norm_entry_set").isin(list(v)) if len(v) > 1 else F.col("norm_entry_set") == v[0]


def _t(v: str) -> Column:
    return F.col("norm_txn_set") == v


def leg_measures() -> dict[str, tuple[Column, Column]]:
    """name -> (condition, signed amount in cents). Sums per loan and day feed every money
    measure."""
    d_minus_c = cents("debit") - cents("credit")
    c_minus_d = cents("credit") - cents("debit")
    inst = _e(*INSTALMENT_SETS)
    return {
        "inst": (_a("loan account monthly instalment") & inst, d_minus_c),
        "inst_interest": (_h("interest income") & inst, c_minus_d),
        "inst_principal": (_a("loan account principal") & inst, c_minus_d),
        "bank_receipts": (_h("bank"), cents("debit")),
        "loan_line_utilized": (_a("loan disbursed"), c_minus_d),
        "processing_fees": (_a("loan account processing fees")
                            & _e("processing fees", "gst processing fees"), d_minus_c),
        "interest_income_dealer": (_h("interest income") & _a("dealer interest"), c_minus_d),
        "interest_income_bpi": (_h("interest income") & _a("broken period interest"), c_minus_d),
        "interest_income_days": (_h("interest income") & _a("days interest"), c_minus_d),
        "interest_income_monthly_interest": (_h("interest income") & _a(*MONTHLY_INTEREST_ACCOUNTS),
                                             c_minus_d),
        "fees_income_pf": (_h("fee income") & _a("processing fees"), c_minus_d),
        "fees_income_foreclosure": (_h("fee income") & _a("foreclosure fees"), c_minus_d),
        "fees_income_insurance": (_h("fee income") & _a("insurance fees"), c_minus_d),
        "loan_amount": (_a("loan sanction"), d_minus_c),
        "pending_disbursal": (_a("loan account pending disbursement") & _h("loan account"), c_minus_d),
        "loan_line_available": (_a("loan line"), c_minus_d),
        "excess_amount": (_a("loan account excess") & _h("loan account"), c_minus_d),
        "late_payment_fees": (_a("loan account late payment fees")
                              & _e("late payment fees", "gst late payment fees"), d_minus_c),
        "penalty_interest": (_a("penalty interest"), c_minus_d),
        "bpi": (_a("broken period interest"), c_minus_d),
        "insurance_fees": (_h("insurance dealer"), c_minus_d),
        "foreclosure_fees": (_a("loan account foreclosure fees")
                             & _e("foreclosure fees", "gst foreclosure fees"), d_minus_c),
        "other_interest": (_a("days interest"), c_minus_d),
        "waiver": (_a("penalty waiver") & _e("receipt"), d_minus_c),
        "principal": (_a("loan account principal"), d_minus_c),
        "dues": (_a(*DUES_ACCOUNTS), d_minus_c),
        "dues_legacy": (_a("loan account dues", "loan account instalment dues",
                           "loan account future dues"), d_minus_c),
        "instalment_dues": (_a("loan account instalment dues"), d_minus_c),
        "account_dues": (_a("loan account dues"), d_minus_c),
        "statement_excess": (_a("loan account excess"), c_minus_d),
    }


# The seven charge kinds that raise penalty dues in the daily waterfall.
CHARGE_MEASURES = ("processing_fees", "bpi", "insurance_fees", "foreclosure_fees", "other_interest",
                   "late_payment_fees", "penalty_interest")

MEASURE_NAMES = ("inst", "inst_interest", "inst_principal", "bank_receipts", "loan_line_utilized",
                 "processing_fees", "interest_income_dealer", "interest_income_bpi",
                 "interest_income_days", "interest_income_monthly_interest", "fees_income_pf",
                 "fees_income_foreclosure", "fees_income_insurance", "loan_amount",
                 "pending_disbursal", "loan_line_available", "excess_amount", "late_payment_fees",
                 "penalty_interest", "bpi", "insurance_fees", "foreclosure_fees", "other_interest",
                 "waiver", "principal", "dues", "dues_legacy", "instalment_dues", "account_dues",
                 "statement_excess")


def bounce_leg() -> Column:
    return (_e("bounce", "late payment fees", "gst late payment fees")
            & _a("loan account returns", "loan account late payment fees"))


def _first_date(cond: Column) -> Column:
    return F.min(F.when(cond, F.col("entry_date")))


def ledger_days(clean: DataFrame) -> DataFrame:
    """One row per loan and value date: every leg measure summed, plus the day's markers.

    This is the only pass over raw legs for the monthly and daily jobs. Money is summed as long
    cents, so the aggregate is a code-generated hash aggregate over fixed-width values.
    Partial aggregation collapses a busy loan's legs on the map side, so a hot loan costs one
    row per day after the shuffle. The few marker legs whose text is carried (status, terms
    documents, end-of-month moratorium due months) are aggregated apart, over those legs
    only, and joined back on the same (loan, day) key. Days without due months have NULL there, and
    terms and due months are all NULL when ``clean`` was read without ``current_meta`` and ``due_date``.
    """
    legs = loan_legs(clean)
    document = F.col("current_meta") if "current_meta" in clean.columns else F.lit(None).cast("string")
    due = F.col("due_date") if "due_date" in clean.columns else F.lit(None).cast("date")
    aggs = [
        F.sum(F.when(cond, amount).otherwise(F.lit(0).cast("long"))).alias(name)
        for name, (cond, amount) in leg_measures().items()
    ]
    aggs += [
        F.count(F.when(bounce_leg(), F.lit(1))).alias("bounce_legs"),
        F.max(F.when(_t("eom moratorium"), 1).otherwise(0)).alias("eom_day"),
        F.max(F.when(_h("interest income") & (F.col("norm_subgroup") == "moratorium"), 1)
              .otherwise(0)).alias("moratorium_interest"),
        F.max(F.when(_a("closed"), 1).otherwise(0)).alias("closed_leg"),
        F.min(F.when(_a("closed"), F.col("id"))).alias("_closed_id"),
        _first_date(_a("loan sanction")).alias("sanction_date"),
        _first_date(_a("loan disbursed")).alias("first_loan_line_utilization_date"),
        F.max(F.when(_h("bank") & (F.col("debit") > 0), F.col("entry_date")))
        .alias("last_bank_receipt_date"),
        _first_date(_t("monthly instalment")).alias("instalment_start_date"),
        _first_date(_a("loan account returns", "loan account late payment fees"))
        .alias("first_bounce_date"),
    ]
    sums = legs.groupBy("sublan_id", "entry_date").agg(*aggs)
    eom_due = _t("eom moratorium") & (F.col("norm_subgroup") == "eom_moratorium")
    markers = legs.filter(_h("loan status") | _a("current meta") | eom_due).groupBy("sublan_id", "entry_date").agg(
        F.max(F.when(_h("loan status"), F.struct(F.col("id"), F.trim("account").alias("v")))).alias("status_leg"),
        F.max(F.when(_a("current meta"), F.struct(F.col("id"), document.alias("v"))))
        .alias("_document"),
        F.collect_set(F.when(eom_due, F.trunc(due, "month"))).alias("eom_due_months"),
    ).withColumn("_parsed", F.try_parse_json("_document.v"))
    # Each document is read once, on its day; later steps carry its few typed terms.
    markers = markers.withColumns({
        "terms_leg": F.when(F.col("_document").isNotNull(), F.struct("_document.id", document_terms("_parsed").alias("v"))),
        "eom_due_months": F.when(F.size("eom_due_months") > 0, F.col("eom_due_months")),
    }).drop("_document", "_parsed")
    return sums.join(markers, ["sublan_id", "entry_date"], "left").withColumns({
        "closed_leg_first": F.when(F.col("_closed_id").isNotNull(),
                                   F.struct(F.col("_closed_id").alias("id"), F.col("entry_date").alias("v"))),
    }).drop("_closed_id")
