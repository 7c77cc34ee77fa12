"""CMS post change log from a stream of post changes.

Every inserted, updated or deleted post is logged with its name, title, last editor (a change
without one is not logged) and a half-hour stamp: ``yyyyMMddHH`` followed by ``30`` when the minute
is past 30, else ``00`` (minute 30 itself falls in the ``00`` half).

Changes can arrive more than once. The stream remembers the ids it has seen and drops repeats. Each
micro-batch is written to its own folder keyed by batch id, so a replay rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import is_blank
from lendlake.session import new_run_dir
from lendlake.streaming.refresh import stream_table


def half_hour_stamp(ts: str = "changed_at"):
    minute = F.minute(ts)
    return F.concat(F.date_format(ts, "yyyyMMddHH"), F.when(minute > 30, F.lit("30")).otherwise(F.lit("00")))


def change_log(changes: DataFrame) -> DataFrame:
    """Log rows for a batch or stream of post changes."""
    return changes.filter(~is_blank("edit_last")).select(
        "change_id", half_hour_stamp().alias("stamp"), "post_id", F.lit("changed").alias("activity"),
        F.lit("post").alias("post_type"), "post_name", "post_title",
        F.col("edit_last").try_cast("int").alias("last_edited"), F.col("op").alias("change"), "changed_at")


def log_post_changes(spark: SparkSession, tables_dir: str, run_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream the post changes to the end, append the log per batch, return the whole log."""
    out_dir = f"{run_dir}/log"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        change_log(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    changes = stream_table(spark, tables_dir, "wp_post_changes", files_per_batch).dropDuplicates(["change_id"])
    (changes.writeStream.foreachBatch(each_batch)
     .option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(out_dir).drop("batch")


def post_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a CMS post with its last editor and half-hour stamp."""
    return log_post_changes(spark, tables_dir, new_run_dir(spark, "post_changes"), files_per_batch=None)
