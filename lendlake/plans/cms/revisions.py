"""CMS revision pruning.

Old revisions (over a month old) are taken one at a time in id order; a revision is moved to
the backup when more than three rows of its parent that are still in the posts table are
dated after midnight starting the revision's day. Each move lowers the counts later
revisions see.

Only moves on the same day or a later one matter to a revision. So where a parent's revisions of
one day all have higher ids than those of earlier days and lower ids than those of later days, which
is the rule, the day stands alone: its revisions are moved from the lowest id on until three
rows are left. That leaves one id to find for each day, up to which all are moved.

Days whose ids are mixed with those of other days form a run. Only these runs are decided one
revision at a time; rows pass in id order, and the state is one number for each day of the run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake import APP_AS_OF
from lendlake.session import materialize
from lendlake.sources import sinks
from lendlake.sources.tables import read_table

KEEP = 3


def _stepwise() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The decision for runs of mixed days, from rows ``post_parent, run, id, place, days, counts, later``
    in order of parent, run and id.

    Built in a closure so that it ships to Python workers by value (workers need not have this
    package on their path).
    """
    keep = KEEP

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, tree = None, []
        for batch in batches:
            moved = []
            for parent, number, row_id, place, days, counts, later in zip(*(c.to_pylist() for c in batch.columns)):
                if (parent, number) != run:
                    run, tree = (parent, number), [0] * (days + 1)
                # Sums of a binary indexed tree in which the last day has place 1.
                at = place
                while at:
                    later -= tree[at]
                    at &= at - 1
                if later > keep:
                    moved.append(row_id)
                    # A row at midnight is later than the midnights of earlier days only.
                    at = place if counts else place + 1
                    while at <= days:
                        tree[at] += 1
                        at += at & -at
            yield pa.RecordBatch.from_arrays([pa.array(moved, pa.int64())], names=["id"])

    return decide


def revision_days(rows: DataFrame) -> DataFrame:
    """``post_parent, day, later, others, run, days, place`` of every day on which a parent has old revisions.

    ``later`` counts the parent's rows after the day's midnight and ``others`` those that aren't old
    revisions of the day. Days of one ``run`` have mixed ids; it has ``days`` days, the last at
    ``place`` 1. The windows run over one row for each day of a parent.
    """
    old = F.col("is_old")
    by_day = rows.groupBy("post_parent", "day").agg(
        F.count_if("counts").alias("counted"), F.count_if(old & F.col("counts")).alias("old_counted"),
        F.count("*").alias("n"), F.min(F.when(old, F.col("id"))).alias("low"), F.max(F.when(old, F.col("id"))).alias("high"))
    days = Window.partitionBy("post_parent").orderBy("day")
    after = days.rowsBetween(1, Window.unboundedFollowing)
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    later = F.col("counted") + F.coalesce(F.sum("n").over(after), F.lit(0))
    counted = (by_day.withColumn("later", later).withColumn("others", F.col("later") - F.col("old_counted"))
               .where("low is not null"))
    # A run begins where all ids so far are below all that follow.
    starts = F.coalesce(F.max("high").over(before) < F.min("low").over(days.rowsBetween(0, Window.unboundedFollowing)),
                        F.lit(True))
    runs = counted.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(days))
    run = Window.partitionBy("post_parent", "run")
    return runs.select("post_parent", "day", "later", "others", "run", F.count("*").over(run).alias("days"),
                       F.row_number().over(run.orderBy(F.col("day").desc())).alias("place"))


def revisions_to_move(posts: DataFrame, as_of: datetime = APP_AS_OF) -> DataFrame:
    """The old revisions that pruning moves, with all their columns."""
    cutoff = F.add_months(F.lit(as_of.date()), -1)
    day = F.to_date("post_date")
    rows = posts.where("post_parent is not null and post_date is not null").select(
        "id", "post_parent", day.alias("day"), (F.col("post_date") > day.cast("timestamp_ntz")).alias("counts"),
        ((F.col("post_type") == "revision") & (day < cutoff)).alias("is_old"))
    rows = rows.withColumn("is_old", F.coalesce("is_old", F.lit(False)))
    # Only parents with an old revision matter; top-level posts share parent 0 and never have one.
    old = rows.where("is_old").drop("is_old")
    days = materialize(revision_days(rows.join(old.select("post_parent").distinct(), "post_parent", "left_semi")))

    # A day by itself: with few other rows, the highest ids stay until there are three rows.
    alone = days.where("days = 1").select("post_parent", "day", "others")
    order = Window.partitionBy("post_parent", "day").orderBy(F.col("id").desc())
    last = (old.where("counts").withColumn("from_top", F.row_number().over(order)).where(F.col("from_top") <= KEEP + 1)
            .join(alone, ["post_parent", "day"]).where(F.col("from_top") + F.col("others") == KEEP + 1)
            .select("post_parent", "day", F.col("id").alias("last")))
    by_rule = (old.join(alone, ["post_parent", "day"]).join(last, ["post_parent", "day"], "left")
               .where((F.col("others") > KEEP) | (F.col("id") <= F.col("last"))).select("id"))

    mixed = (old.join(days.where("days > 1"), ["post_parent", "day"]).repartition("post_parent", "run")
             .sortWithinPartitions("post_parent", "run", "id")
             .select("post_parent", "run", "id", "place", "days", "counts", "later"))
    moved = by_rule.union(mixed.mapInArrow(_stepwise(), "id long"))
    return posts.join(moved, "id", "left_semi")


def apply_pruning(posts: DataFrame, moved: DataFrame) -> DataFrame:
    """The posts table without the moved revisions (write the backup first)."""
    return posts.join(moved.select("id"), "id", "left_anti")


def publish_pruning(spark: SparkSession, posts_dir: str, backup_dir: str, posts: DataFrame,
                    as_of: datetime = APP_AS_OF) -> None:
    """Write the pruned revisions to the backup, then the posts table without them."""
    moved = materialize(revisions_to_move(posts, as_of))
    sinks.append_missing(spark, backup_dir, moved, ["id"])
    sinks.publish(spark, posts_dir, lambda _: apply_pruning(posts, moved))


def prune_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old revisions moved to the backup, one at a time in id order, keeping three newer rows."""
    return revisions_to_move(read_table(spark, tables_dir, "wp_posts"))
