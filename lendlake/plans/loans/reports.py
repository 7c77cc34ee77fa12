"""Portfolio reports and per-loan ledger extracts.

All of these aggregate with partial (map-side) aggregation before any shuffle, so a loan
account or loan that holds a large share of the ledger costs one pre-aggregated row per map
task rather than its raw legs. Distinct counts are written as two grouping levels for the
same reason.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake import LEDGER_AS_OF
from lendlake.functions.money import cents, from_cents
from lendlake.functions.text import is_blank, norm
from lendlake.plans.loans.daily import loan_grace_dpd
from lendlake.plans.loans.ledger import ACCOUNT_LEVEL_ID, DAY_COLUMNS, clean_ledger, ledger_days, loan_legs
from lendlake.plans.loans.monthly import month_ledger_from_table
from lendlake.session import materialize
from lendlake.sources.tables import read_table

ID_BLOCK_BITS = 20
"""Running totals over a loan's legs are cut at every 2**ID_BLOCK_BITS leg ids."""

D22 = T.DecimalType(22, 2)
D32 = T.DecimalType(32, 2)


def _clean(spark: SparkSession, tables_dir: str, columns: str | tuple[str, ...] = DAY_COLUMNS) -> DataFrame:
    """Clean legs with the columns that a report uses."""
    columns = tuple(columns.split()) if isinstance(columns, str) else columns
    return clean_ledger(read_table(spark, tables_dir, "loan_entries"), columns)


def _zero():
    return F.lit(0).cast(T.DecimalType(13, 2))


def portfolio_summary(months: DataFrame) -> DataFrame:
    return months.groupBy("obs_month").agg(
        F.count("*").alias("live_loans"),
        from_cents(F.sum("m_loan_line_utilized"), 32).alias("disbursed"),
        from_cents(F.sum("m_bank_receipts"), 32).alias("bank_receipts"),
        from_cents(F.sum("c_principal"), 32).alias("closing_principal"),
    )


def collection_efficiency(months: DataFrame) -> DataFrame:
    """Per calendar month: instalments billed, bank receipts and receipts over billing."""
    g = months.groupBy("obs_month").agg(F.count("*").alias("loans"), F.sum("m_inst").alias("_b"),
                                        F.sum("m_bank_receipts").alias("_r"))
    return g.select("obs_month", "loans", from_cents("_b", 32).alias("billed"), from_cents("_r", 32).alias("received"),
                    F.when(F.col("_b") != 0, F.col("_r").cast("double") / F.col("_b").cast("double"))
                    .alias("collection_ratio"))


def loan_collection_efficiency(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Portfolio collection efficiency per month: bank receipts against instalments billed."""
    return collection_efficiency(month_ledger_from_table(spark, tables_dir, as_of))


def portfolio_monthly_summary(spark: SparkSession, tables_dir: str,
                              as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Portfolio totals per calendar month: live loans, disbursed, receipts, principal."""
    return portfolio_summary(month_ledger_from_table(spark, tables_dir, as_of))


def vintage_receipts(days: DataFrame, last_month: date = LEDGER_AS_OF) -> DataFrame:
    """Cumulative receipts over sanctioned amount per sanction-month cohort and month on book."""
    end = F.trunc(F.lit(last_month), "month")
    loans = (
        days.groupBy("sublan_id").agg(
            F.min(F.when(F.col("loan_amount_legs") > 0, F.col("entry_date"))).alias("sanction_date"),
            F.sum("loan_amount").alias("sanctioned"))
        .filter(F.col("sanction_date").isNotNull())
        .withColumn("cohort_start", F.trunc("sanction_date", "month"))
    )
    receipts = (
        days.filter(F.col("bank_receipts") != 0)
        .select("sublan_id", F.trunc("entry_date", "month").alias("m"), "bank_receipts")
        .join(loans.select("sublan_id", "cohort_start"), "sublan_id")
        .filter(F.col("m") <= end)
        .withColumn("months_on_book",
                    F.greatest(F.lit(0), F.months_between("m", "cohort_start").cast("int")))
        .groupBy("cohort_start", "months_on_book").agg(F.sum("bank_receipts").alias("receipts"))
    )
    cohorts = loans.groupBy("cohort_start").agg(
        F.count("*").alias("loans"), F.sum("sanctioned").alias("sanctioned_total"))
    span = F.months_between(end, "cohort_start").cast("int")
    grid = cohorts.filter(span >= 0).select(
        "*", F.explode(F.sequence(F.lit(0), span)).alias("months_on_book"))
    running = Window.partitionBy("cohort_start").orderBy("months_on_book") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = grid.join(receipts, ["cohort_start", "months_on_book"], "left").withColumn(
        "cum_receipts", F.coalesce(F.sum("receipts").over(running), F.lit(0)))
    return out.select(
        F.date_format("cohort_start", "yyyyMM").alias("cohort"), "months_on_book", "loans",
        from_cents("sanctioned_total", 32).alias("sanctioned_total"),
        from_cents("cum_receipts", 32).alias("cum_receipts"),
        F.when(F.col("sanctioned_total") != 0,
               F.col("cum_receipts").cast("double") / F.col("sanctioned_total").cast("double"))
        .alias("receipt_ratio"))


def loan_vintage_receipts(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Vintage curves of receipts against sanctioned money by cohort and month on book."""
    clean = _clean(spark, tables_dir, "id sublan_id entry_date head account debit credit")
    legs = loan_legs(clean)
    is_sanction = F.col("norm_account") == "loan sanction"
    days = legs.groupBy("sublan_id", "entry_date").agg(
        F.count(F.when(is_sanction, 1)).alias("loan_amount_legs"),
        F.sum(F.when(is_sanction, cents("debit") - cents("credit")).otherwise(0)).alias("loan_amount"),
        F.sum(F.when(F.col("norm_head") == "bank", cents("debit")).otherwise(0)).alias("bank_receipts"),
    )
    return vintage_receipts(days, as_of)


def line_utilization(clean: DataFrame) -> DataFrame:
    account_level = F.col("norm_sublan_id") == ACCOUNT_LEVEL_ID
    c_minus_d = cents("credit") - cents("debit")

    def acct_sum(cond):
        return F.sum(F.when(cond, c_minus_d).otherwise(0))

    per_loan = clean.groupBy("lan_id", "sublan_id").agg(
        F.first(account_level).alias("is_account"),
        F.count("*").alias("legs"),
        acct_sum(F.col("norm_account") == "loan line").alias("line_credit"),
        acct_sum(F.col("norm_account") == "loan account pending disbursement").alias("pending"),
        acct_sum(F.col("norm_account") == "loan disbursed").alias("disbursed"),
    )
    acc = F.col("is_account")
    return per_loan.groupBy("lan_id").agg(
        F.coalesce(F.sum(F.when(acc, F.col("legs"))), F.lit(0)).cast("long").alias("account_legs"),
        from_cents(F.coalesce(F.sum(F.when(acc, F.col("line_credit"))), F.lit(0))).alias("line_credit"),
        from_cents(F.coalesce(F.sum(F.when(acc, F.col("pending"))), F.lit(0))).alias("pending_disbursement"),
        F.count(F.when(~acc, 1)).cast("long").alias("loans"),
        from_cents(F.coalesce(F.sum(F.when(~acc, F.col("disbursed"))), F.lit(0))).alias("disbursed"),
    )


def credit_line_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan account: account-level line movements against money disbursed through its loans."""
    clean = _clean(spark, tables_dir, "id lan_id sublan_id account debit credit").withColumn("sublan_id", F.when(
        F.col("norm_sublan_id") == ACCOUNT_LEVEL_ID, F.lit(ACCOUNT_LEVEL_ID)).otherwise(F.col("sublan_id")))
    return line_utilization(clean)


def dealer_summary(clean: DataFrame) -> DataFrame:
    payouts = clean.filter((F.col("norm_entry_set") == "beneficiary disbursal") & (F.col("norm_head") == "dealer"))
    per_drawdown = payouts.groupBy(F.trim("account").alias("dealer"), "sublan_id", "subgroup").agg(
        F.sum(cents("credit")).alias("paid"), F.min("entry_date").alias("first_payout"),
        F.max("entry_date").alias("last_payout"))
    return per_drawdown.groupBy("dealer").agg(
        F.count("*").cast("long").alias("drawdowns"), from_cents(F.sum("paid")).alias("paid"),
        F.min("first_payout").alias("first_payout"), F.max("last_payout").alias("last_payout"))


def dealer_disbursal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money paid out to each dealer through drawdowns, with counts and first/last payout."""
    return dealer_summary(_clean(spark, tables_dir, "id sublan_id entry_date entry_set head account subgroup credit"))


def bounce_rate(clean: DataFrame) -> DataFrame:
    per_txn = loan_legs(clean).groupBy("txn_set_id").agg(
        F.max((F.col("norm_txn_set") == "nach update").cast("int")).alias("nach"),
        F.min("entry_date").alias("first_date"),
        F.max((F.col("norm_entry_set") == "bounce").cast("int")).alias("bounced"),
    ).filter(F.col("nach") == 1)
    return per_txn.groupBy(F.date_format("first_date", "yyyyMM").alias("obs_month")).agg(
        F.count("*").cast("long").alias("presentations"),
        F.sum("bounced").cast("long").alias("bounced"),
    ).withColumn("bounce_rate", (F.col("bounced") / F.col("presentations")).cast("double"))


def nach_bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly direct-debit presentations, bounces and bounce rate across the portfolio."""
    return bounce_rate(_clean(spark, tables_dir, "id sublan_id entry_date txn_set txn_set_id entry_set"))


def closure_details(clean: DataFrame) -> DataFrame:
    close = loan_legs(clean).filter(F.col("norm_entry_set") == "close")
    return close.groupBy("sublan_id").agg(
        F.min("entry_date").alias("closure_date"),
        from_cents(F.coalesce(F.sum(F.when(F.col("norm_account") == "loan account principal",
                                           cents("credit"))), F.lit(0))).alias("closure_amount"),
        F.max((F.col("norm_account") == "principal transfer").cast("int")).alias("_pt"),
        F.max((F.col("norm_account") == "transfer within limit").cast("int")).alias("_tw"),
    ).select(
        "sublan_id", "closure_date", F.date_format("closure_date", "yyyyMM").alias("closure_month"),
        "closure_amount",
        F.when(F.col("_pt") == 1, "Principal Transfer").when(F.col("_tw") == 1, "Transfer within")
        .otherwise("Bank").alias("closure_mode"))


def loan_closure_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal settled at closure and how it was settled, per closed loan."""
    return closure_details(_clean(spark, tables_dir, "id sublan_id entry_date entry_set account credit"))


def instalments_left(clean: DataFrame) -> DataFrame:
    """Unpaid billed instalments after applying all instalment receipts oldest first.

    Running totals have two levels: sums of blocks of leg ids, then the legs of each block. So the legs
    of one loan are spread over many tasks; only its block sums meet.
    """
    legs = loan_legs(clean)
    is_debit = ((F.col("norm_txn_set") == "monthly instalment") & (F.col("norm_entry_set") == "instalment")
                & (F.col("norm_account") == "loan account monthly instalment") & (F.col("debit") > 0))
    is_receipt = ((F.col("norm_entry_set") == "receipt")
                  & (F.col("norm_account") == "loan account instalment dues") & (F.col("credit") > 0))
    rel = legs.filter(is_debit | is_receipt).select(
        "sublan_id", "id", "due_date", "debit", F.shiftright("id", ID_BLOCK_BITS).alias("_block"),
        F.when(is_debit, cents("debit")).alias("_d"), F.when(~is_debit, cents("credit")).alias("_c"))
    loan, order = Window.partitionBy("sublan_id"), Window.partitionBy("sublan_id").orderBy("_block")
    blocks = rel.groupBy("sublan_id", "_block").agg(F.sum("_d").alias("_d"), F.sum("_c").alias("_c")).select(
        "sublan_id", "_block",
        F.coalesce(F.sum("_d").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_c").over(loan), F.lit(0)).alias("_r"), F.sum("_d").over(loan).alias("_billed"))
    within = Window.partitionBy("sublan_id", "_block").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = (rel.filter(F.col("_d").isNotNull()).join(blocks, ["sublan_id", "_block"])
            .withColumn("_s", F.col("_before") + F.sum("_d").over(within)).filter(F.col("_s") > F.col("_r")))
    counts = left.groupBy("sublan_id").agg(F.count("*").alias("instalments_left"))
    return left.join(counts, "sublan_id").select(
        "sublan_id", "id", "due_date", "debit",
        from_cents(F.least(F.col("_d"), F.col("_s") - F.col("_r"))).alias("left_amount"), "instalments_left",
        from_cents(F.col("_billed") - F.col("_r"), 32).alias("total_left"))


def loan_instalments_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which billed instalments remain unpaid and how much of each is left."""
    return instalments_left(_clean(spark, tables_dir, "id sublan_id due_date txn_set entry_set account debit credit"))


def ledger_statement(clean: DataFrame) -> DataFrame:
    """Legs plus four running balance rows per entry date, with ids that sort after real ids."""
    legs = loan_legs(clean)
    real = legs.select("sublan_id", "id", "entry_date", "account", F.col("debit").cast(D22).alias("debit"),
                       F.col("credit").cast(D22).alias("credit"), F.lit(0).alias("is_summary"))
    days = ledger_days(clean)
    running = Window.partitionBy("sublan_id").orderBy("entry_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bal = days.select(
        "sublan_id", "entry_date",
        *[from_cents(F.sum(m).over(running)).alias(f"b{k}") for k, m in enumerate(
            ("principal", "instalment_dues", "account_dues", "statement_excess"))])
    zero = F.lit(0).cast(D22)
    rows = F.array(
        F.struct(F.lit(0).alias("k"), F.lit("Loan Account Principal").alias("account"),
                 F.col("b0").alias("debit"), zero.alias("credit")),
        F.struct(F.lit(1).alias("k"), F.lit("Loan Account Instalment Dues").alias("account"),
                 F.col("b1").alias("debit"), zero.alias("credit")),
        F.struct(F.lit(2).alias("k"), F.lit("Loan Account Dues").alias("account"),
                 F.col("b2").alias("debit"), zero.alias("credit")),
        F.struct(F.lit(3).alias("k"), F.lit("Loan Account Excess").alias("account"),
                 zero.alias("debit"), F.col("b3").alias("credit")),
    )
    summary = bal.select("sublan_id", "entry_date", F.explode(rows).alias("r")).select(
        "sublan_id",
        F.concat(F.lit("999999999"), F.col("r.k").cast("string"),
                 F.date_format("entry_date", "yyyyMMdd")).cast("long").alias("id"),
        "entry_date", "r.account", "r.debit", "r.credit", F.lit(1).alias("is_summary"))
    return real.unionByName(summary)


def loan_ledger_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer statement: ledger legs plus running balance rows per entry date."""
    return ledger_statement(_clean(spark, tables_dir))


def dense_number(df: DataFrame, col: str = "n") -> DataFrame:
    """Number the rows 1..n without sending them through one task.

    Rows keep their partition; a per-partition count (one row per partition, so its size is
    bounded by the partition count and safe to broadcast) gives each partition its offset. The
    rows are written once with their partition number, as both steps must see the same ones.
    """
    tagged = materialize(df.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}))
    tagged = tagged.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = tagged.groupBy("_pid").agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(col, F.col("_offset") + F.col("_idx") + 1)
            .drop("_pid", "_mid", "_idx", "_offset"))


def change_seed(clean: DataFrame) -> DataFrame:
    """Every loan marked changed, numbered 1..n with a 12-digit stamp (order left open)."""
    loans = loan_legs(clean).select(F.col("sublan_id").alias("object_id")).distinct()
    return dense_number(loans).select(
        "object_id", F.lit("changed").alias("activity"), F.lit("sublan").alias("object_type"),
        F.lpad(F.col("n").cast("string"), 12, "0").alias("stamp"))


def loan_change_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily full reseed: every loan in the ledger marked as changed."""
    return change_seed(_clean(spark, tables_dir, "sublan_id"))


def queue_loan_changes(spark: SparkSession, queue_dir: str, seed: DataFrame) -> int:
    """Append seed rows to the loan change queue, skipping loans already queued."""
    from lendlake.sources import sinks

    return sinks.append_missing(spark, queue_dir, seed, ["object_id"])


def trial_balance(legs: DataFrame) -> DataFrame:
    """Debits, credits and balances of every account in each month in which it has a leg.

    Months are summed first, so the running balance of an account passes over its months only.
    """
    months = legs.groupBy(F.date_format("entry_date", "yyyyMM").alias("month"), norm("head").alias("head"),
                          norm("account").alias("account")).agg(
        F.coalesce(F.sum("debit"), F.lit(0)).cast("decimal(38,2)").alias("debit"),
        F.coalesce(F.sum("credit"), F.lit(0)).cast("decimal(38,2)").alias("credit"))
    upto = F.sum(F.col("debit") - F.col("credit")).over(
        Window.partitionBy("head", "account").orderBy("month")).cast("decimal(38,2)")
    return months.withColumn("closing_balance", upto).select(
        "month", "head", "account",
        (F.col("closing_balance") - F.col("debit") + F.col("credit")).cast("decimal(38,2)").alias("opening_balance"),
        "debit", "credit", "closing_balance")


def ledger_trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trial balance of the whole ledger, account-level legs included."""
    legs = read_table(spark, tables_dir, "loan_entries").select(
        "id", "entry_date", "head", "account", "debit", "credit").distinct()
    return trial_balance(legs)


def portfolio_by_customer(legs: DataFrame, grace: DataFrame, sublan: DataFrame) -> DataFrame:
    """Loans, principal outstanding and worst days past due of every customer.

    ``legs`` need sublan_id, lan_id and account; copies change nothing, as only extremes are taken.
    Loans are summed per customer on the map side first, so the many loans without a customer
    do not meet in one task.
    """
    accounts = legs.groupBy("sublan_id").agg(
        F.max("lan_id").alias("lan_id"), F.coalesce(F.max(norm("account") == "closed"), F.lit(False)).alias("closed"))
    latest = grace.groupBy("sublan_id").agg(
        F.max_by(F.struct("eom_closing_principal", "eom_dpd_days"), "obs_month").alias("last"))
    customers = sublan.filter((F.col("coll_id") == "lan") & (F.col("meta_key") == "customer_id")
                              & ~is_blank("meta_value")).groupBy(F.col("object_id").alias("lan_id")).agg(
        F.max("meta_value").alias("customer_id"))
    loans = latest.join(accounts, "sublan_id").join(customers, "lan_id", "left")
    return loans.groupBy("customer_id").agg(
        F.count("*").alias("loans"), F.count_if(~F.col("closed")).alias("live_loans"),
        F.sum("last.eom_closing_principal").cast("decimal(38,2)").alias("principal_outstanding"),
        F.max("last.eom_dpd_days").alias("worst_dpd_days"))


def customer_portfolio(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Exposure per customer across all loans, from each loan's latest month."""
    legs = read_table(spark, tables_dir, "loan_entries").select("sublan_id", "lan_id", "account")
    return portfolio_by_customer(legs, loan_grace_dpd(spark, tables_dir, as_of), read_table(spark, tables_dir, "sublan"))
