"""Incremental refresh with Structured Streaming: rebuild only the entities that changed.

Each source table is read as a file stream with its declared schema. Every micro-batch:

1. stores its rows under the run's ``received`` folder, one folder per key bucket and batch
   id, so an entity can be rebuilt from everything received so far (late, back-dated
   rows included: nothing is dropped by a watermark) while reading only its buckets;
2. names the dirty entities (distinct keys in the batch);
3. rebuilds them from all their received rows with the same batch job used elsewhere, and
   overwrites the partitions of the output table that they fall in: the previous rows of these
   buckets minus the dirty keys plus the rebuilt rows;
4. appends one log row per refreshed entity and batch.

All writes are keyed by the batch id, so a batch replayed after a restart writes the same rows again;
offsets live in the stream's checkpoint. Results do not depend on how the input is split into batches
because each rebuild reads every row received.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import LEDGER_AS_OF
from lendlake.functions.text import norm
from lendlake.plans.loans.calendar import deal_by_loan
from lendlake.plans.loans.ledger import ACCOUNT_LEVEL_ID, clean_ledger, ledger_days, ledger_extract
from lendlake.plans.loans.monthly import month_balances, month_ledger
from lendlake.session import materialize
from lendlake.sources import sinks
from lendlake.sources.tables import SCHEMAS, read_table, table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """A table read as a stream with its declared schema.

    A table stored as a folder of files is streamed ``files_per_batch`` files at a time; a table stored
    as a single file is streamed from its parent folder through a file-name filter. None takes all
    files that have arrived as one micro-batch. That is the way to catch up on a long backlog: a
    batch rewrites the buckets it touches, so many small ones would write the table over and over.
    """
    path = table_path(tables_dir, name)
    fs, p = sinks._fs(spark, path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def refresh_by_key(stream: DataFrame, run_dir: str, key_of: Callable[[DataFrame], DataFrame],
                   rebuild: Callable[[DataFrame, DataFrame], DataFrame], out_keys: list[str],
                   log_key: str, after: Callable[[DataFrame, DataFrame, list[int], int], None] | None = None) -> None:
    """Run ``stream`` to the end of its input with the four steps above.

    ``key_of(batch)`` gives the dirty keys (one column named ``log_key``); ``rebuild(received,
    dirty)`` returns the output rows of those keys from all received rows; ``after(received,
    dirty, buckets, batch_id)``, if given, refreshes further tables of the same keys in the same batch.
    """
    received_dir, out_dir, log_dir = f"{run_dir}/received", f"{run_dir}/output", f"{run_dir}/log"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        (batch.withColumns({"_bucket": sinks.bucket_of(log_key), "_batch": F.lit(batch_id)}).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket", "_batch").parquet(received_dir))
        dirty = materialize(key_of(batch).distinct())
        buckets = [r[0] for r in dirty.select(sinks.bucket_of(log_key)).distinct().collect()]  # at most sinks.BUCKETS
        received = batch if not buckets else (
            spark.read.schema(batch.schema).option("basePath", received_dir)
            .parquet(*[f"{received_dir}/_bucket={b}" for b in buckets])
            .filter(F.col("_batch") <= batch_id).select(batch.columns))
        requested = dirty.withColumnRenamed(log_key, out_keys[0])
        sinks.replace_in_buckets(spark, out_dir, rebuild(received, dirty), out_keys[0], requested, buckets, batch_id)
        if after is not None:
            after(received, dirty, buckets, batch_id)
        dirty.select(F.col(log_key).alias("entity_id"), F.lit(batch_id).cast("long").alias("batch_id")) \
            .write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")

    (stream.writeStream.foreachBatch(each_batch)
     .option("checkpointLocation", f"{run_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


# --------------------------------------------------------------------------------------------
# Loans: monthly balances kept current from the ledger stream.

def _dirty_loans(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("sublan_id").isNotNull() & (norm("sublan_id") != ACCOUNT_LEVEL_ID)) \
        .select("sublan_id")


def loan_balances_rebuild(as_of: date = LEDGER_AS_OF) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def rebuild(received: DataFrame, dirty: DataFrame) -> DataFrame:
        legs = ledger_extract(received, dirty)
        return month_balances(month_ledger(deal_by_loan(ledger_days(clean_ledger(legs)), legs, as_of), as_of))
    return rebuild


def drawdowns_after(run_dir: str) -> Callable[[DataFrame, DataFrame, list[int], int], None]:
    """Keep the drawdown table of the refreshed loans current in the same batch."""
    from lendlake.plans.loans.drawdowns import drawdown_table

    def step(received: DataFrame, dirty: DataFrame, buckets: list[int], batch_id: int) -> None:
        rows = drawdown_table(clean_ledger(ledger_extract(received, dirty)))
        sinks.replace_in_buckets(received.sparkSession, f"{run_dir}/drawdowns", rows, "sublan_id", dirty, buckets, batch_id)
    return step


def refresh_loans(spark: SparkSession, tables_dir: str, run_dir: str, as_of: date = LEDGER_AS_OF,
                  files_per_batch: int | None = 1, with_drawdowns: bool = True) -> None:
    """Monthly balances (and, by default, the drawdown table) of the loans touched by new legs."""
    refresh_by_key(stream_table(spark, tables_dir, "loan_entries", files_per_batch), run_dir, _dirty_loans,
                   loan_balances_rebuild(as_of), ["sublan_id", "obs_month"], "sublan_id",
                   drawdowns_after(run_dir) if with_drawdowns else None)


def refresh_observations(spark: SparkSession, tables_dir: str, run_dir: str, as_of: date = LEDGER_AS_OF,
                         files_per_batch: int | None = 1) -> None:
    """The full observation table of the loans touched by new legs, with the loan snapshot (each
    loan's latest month, in ``snapshot``) and the drawdown table."""
    from lendlake.plans.loans.observations import OBSERVATION_COLUMNS, monthly_observations, snapshot

    other = [read_table(spark, tables_dir, name) for name in ("sublan", "sublan_collection", "loan_scheme", "lapp_meta")]
    drawdowns = drawdowns_after(run_dir)

    def rebuild(received: DataFrame, dirty: DataFrame) -> DataFrame:
        legs = clean_ledger(ledger_extract(received, dirty))
        return monthly_observations(legs, *other, as_of=as_of).select(*OBSERVATION_COLUMNS)

    def after(received: DataFrame, dirty: DataFrame, buckets: list[int], batch_id: int) -> None:
        rebuilt = sinks.read_buckets(received.sparkSession, f"{run_dir}/output", buckets)
        latest = snapshot(rebuilt.join(dirty, "sublan_id", "left_semi"))
        sinks.replace_in_buckets(received.sparkSession, f"{run_dir}/snapshot", latest, "sublan_id", dirty, buckets, batch_id)
        drawdowns(received, dirty, buckets, batch_id)

    refresh_by_key(stream_table(spark, tables_dir, "loan_entries", files_per_batch), run_dir, _dirty_loans,
                   rebuild, ["sublan_id", "obs_month"], "sublan_id", after)


# --------------------------------------------------------------------------------------------
# Applications: dirty keys and the plain application table from the attribute stream.

def _dirty_apps(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("coll_id") == "lapp").select("object_id")


def unarchived(received: DataFrame, dirty: DataFrame) -> DataFrame:
    """Dirty objects (with a 'lapp' row) whose current is_archived is not 'yes'."""
    from lendlake.plans.origination.attributes import current_values

    rows = received.join(dirty, "object_id", "left_semi")
    cur = current_values(rows)
    archived = cur.filter((F.col("meta_key") == "is_archived") & (norm("meta_value") == "yes")).select("object_id")
    return rows.filter(F.col("coll_id") == "lapp").select("object_id").distinct() \
        .join(archived, "object_id", "left_anti")


def dirty_keys_rebuild(received: DataFrame, dirty: DataFrame) -> DataFrame:
    return unarchived(received, dirty)


def plain_rebuild(received: DataFrame, dirty: DataFrame) -> DataFrame:
    from lendlake.plans.origination.attributes import current_values, plain_fields

    keep = unarchived(received, dirty)
    rows = received.join(keep, "object_id", "left_semi")
    return plain_fields(current_values(rows, "lapp"))


def refresh_application_keys(spark: SparkSession, tables_dir: str, run_dir: str, files_per_batch: int | None = 1) -> None:
    refresh_by_key(stream_table(spark, tables_dir, "lapp_meta", files_per_batch), run_dir, _dirty_apps,
                   dirty_keys_rebuild, ["object_id"], "object_id")


def refresh_applications(spark: SparkSession, tables_dir: str, run_dir: str, files_per_batch: int | None = 1) -> None:
    refresh_by_key(stream_table(spark, tables_dir, "lapp_meta", files_per_batch), run_dir, _dirty_apps,
                   plain_rebuild, ["lapp_id"], "object_id")


def refresh_application_table(spark: SparkSession, tables_dir: str, run_dir: str, files_per_batch: int | None = 1) -> None:
    """The full application table of the applications touched by new attributes, with their rows in
    the personal table (``personal``) and the process table (``processes``).

    The table starts from its stored state, which is also where the values of missing attributes and
    the rows of archived applications come from, whatever earlier batches wrote.
    """
    from lendlake.plans.origination.datasets import OTHER_TABLES, application_table, personal_table
    from lendlake.plans.origination.process import process_table

    *other, stored = [read_table(spark, tables_dir, name) for name in OTHER_TABLES]
    log, bureau = other[0], read_table(spark, tables_dir, "process_meta")
    out_dir = f"{run_dir}/output"
    if sinks.last_step(spark, out_dir) in (None, -1):
        # Batches count from 0, so the stored state is the step before the first.
        sinks.replace_in_buckets(spark, out_dir, stored, "lapp_id", stored.select("lapp_id"), range(sinks.BUCKETS), -1)

    def rebuild(received: DataFrame, dirty: DataFrame) -> DataFrame:
        touched = dirty.withColumnRenamed("object_id", "lapp_id")
        return application_table(received.join(dirty, "object_id", "left_semi"), *other,
                                 stored.join(touched, "lapp_id", "left_semi"))

    def after(received: DataFrame, dirty: DataFrame, buckets: list[int], batch_id: int) -> None:
        touched = dirty.withColumnRenamed("object_id", "lapp_id")
        personal = personal_table(received.join(dirty, "object_id", "left_semi"))
        processes = process_table(*[table.join(touched, "lapp_id", "left_semi").select(table.columns) for table in (log, bureau)])
        for name, rows in (("personal", personal), ("processes", processes)):
            sinks.replace_in_buckets(spark, f"{run_dir}/{name}", rows, "lapp_id", touched, buckets, batch_id)

    # Attributes of every collection count here: any of them can hold an application's newest stamp.
    refresh_by_key(stream_table(spark, tables_dir, "lapp_meta", files_per_batch), run_dir,
                   lambda batch: batch.select("object_id"), rebuild, ["lapp_id"], "object_id", after)


# --------------------------------------------------------------------------------------------
# Query entry points: run the stream over a table to the end and read the result.

def _run(spark: SparkSession, name: str) -> str:
    from lendlake.session import new_run_dir

    return new_run_dir(spark, name)


def loan_refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly balances kept current from the ledger read as a stream."""
    run_dir = _run(spark, "loan_refresh")
    refresh_loans(spark, tables_dir, run_dir, files_per_batch=None)
    return sinks.read_buckets(spark, f"{run_dir}/output")


# What reports read of the refreshed observation table.
REFRESHED_COLUMNS = (
    "sublan_id", "obs_month", "loan_id", "lapp_id", "nbfc", "loan_amount", "loan_tenure", "interest_rate", "loan_status",
    "closing_principal", "bank_receipts", "cum_bank_receipts", "instalment", "cum_instalment", "opening_all_dues",
    "closing_all_dues", "closing_penalty_dues", "knocked_off", "relevant_principal", "dpd_days", "dpd_movement",
    "eom_dpd_days", "cum_no_of_bounces", "nach_status",
)


def loan_observation_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan x month observation table kept current from the ledger read as a stream."""
    run_dir = _run(spark, "loan_observations")
    refresh_observations(spark, tables_dir, run_dir, files_per_batch=None)
    return sinks.read_buckets(spark, f"{run_dir}/output").select(*REFRESHED_COLUMNS)


def application_dirty_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work list of the application refresh: changed, unarchived applications."""
    run_dir = _run(spark, "application_keys")
    refresh_application_keys(spark, tables_dir, run_dir, files_per_batch=None)
    return sinks.read_buckets(spark, f"{run_dir}/output")


def application_refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain application table kept current from the attribute stream."""
    run_dir = _run(spark, "application_refresh")
    refresh_applications(spark, tables_dir, run_dir, files_per_batch=None)
    return sinks.read_buckets(spark, f"{run_dir}/output")


# What reports read of the refreshed application table.
APPLICATION_COLUMNS = (
    "lapp_id", "lan_id", "process_id", "customer_id", "squad", "requested_scheme", "current_stage", "current_status",
    "is_archived", "relationship_manager", "rejected_reason", "requested_tenure", "age", "cibil_score", "auto_approval",
    "req_amount", "hl_current_outstanding", "outbound_calling_count", "lapp_datetime", "kyc_completed_dt",
    "dataset_timestamp", "last_activity_dt", "approval_done_dt", "bv_done_dt",
)


def application_dataset_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full application table kept current from the attribute store read as a stream."""
    run_dir = _run(spark, "application_table")
    refresh_application_table(spark, tables_dir, run_dir, files_per_batch=None)
    return sinks.read_buckets(spark, f"{run_dir}/output").select(*APPLICATION_COLUMNS)
