"""Application status log jobs: funnel milestones, stage turnaround, bureau pulls, process table.

The status log has one row per status change (``lapp_status_change``) or stage work start.
Rows are repeated with the same id and ids do not follow time, so "first" picks are
``min((id, value))`` and "earliest" picks are ``min(process_dt)``; every job is one or two
aggregates per application rather than a scan per milestone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.text import norm
from lendlake.sources.tables import read_table

STATUS_CHANGE = "lapp_status_change"
WORK_STARTED = "lapp_stage_work_started"

# Credit stages with a turnaround report: stage text and report name.
CREDIT_STAGES = (("credit-appraisal", "Appraisal"), ("credit-decision", "Decisioning"), ("cpv", "Ops"),
                 ("credit-approval", "Approval"))

# Funnel milestones: column, the log column it matches and the value; the last two also need
# process_stage 'incomplete-application'.
MILESTONES = (
    ("rejected_dt", "process_stage", "rejected"),
    ("orig_login_dt", "process_stage", "credit-appraisal"),
    ("decision_init_dt", "process_stage", "credit-decision"),
    ("ops_init_dt", "process_stage", "cpv"),
    ("approval_init_dt", "process_stage", "credit-approval"),
    ("form_completed_dt", "process_status", "form-completed"),
    ("decision_completion_time", "process_status", "credit-documentation-initiated"),
    ("documentation_init_time", "process_status", "waiting-for-documentation"),
    ("approval_done_dt", "process_status", "active"),
    ("rate_checked_dt", "process_status", "rate-checked"),
    ("offer_availed_dt", "process_status", "availed-offer"),
    ("doc_uploaded_dt", "process_status", "docs-uploaded"),
)
MILESTONE_NAMES = tuple(m[0] for m in MILESTONES)

# Fixed cost of one pull per credit bureau.
BUREAU_COST = {"cibil": 49, "crif": 22}


def unique_log(log: DataFrame) -> DataFrame:
    """Each log row once: rows sharing an id are identical copies, so a plain ``distinct``
    (a hash aggregate on the values) keeps one of each."""
    return log.distinct()


def funnel_milestones(log: DataFrame) -> DataFrame:
    """Time of the lowest-id status change reaching each milestone, per application."""
    changes = unique_log(log).filter(F.col("process_type") == STATUS_CHANGE)
    in_incomplete = F.col("process_stage") == "incomplete-application"

    def first(col: str, value: str, name: str) -> Column:
        cond = F.col(col) == value
        if name in ("offer_availed_dt", "doc_uploaded_dt"):
            cond = cond & in_incomplete
        return F.min(F.when(cond, F.struct("id", "process_dt"))).getField("process_dt").alias(name)

    return changes.groupBy("lapp_id").agg(*[first(c, v, n) for n, c, v in MILESTONES])


def activity_span(log: DataFrame) -> DataFrame:
    u = unique_log(log)
    return u.groupBy("lapp_id").agg(
        F.min("process_dt").alias("first_activity_dt"), F.max("process_dt").alias("last_activity_dt"),
        F.min(F.when(F.col("process_stage") == "rejected", F.struct("id", "updated_by")))
        .getField("updated_by").alias("rejected_by"))


def stage_turnaround(log: DataFrame) -> DataFrame:
    """Initiation, work start and completion of each credit stage per application.

    Completion is the first status change strictly after the stage's last change, in any
    stage: a forward as-of lookup done by merging the stage rows into the application's
    changes and taking a running minimum in descending time order.
    """
    u = unique_log(log)
    stage_name = F.create_map(*[x for s, n in CREDIT_STAGES for x in (F.lit(s), F.lit(n))])
    changes = u.filter(F.col("process_type") == STATUS_CHANGE)
    started = u.filter(F.col("process_type") == WORK_STARTED)
    stages = [s for s, _ in CREDIT_STAGES]
    per_stage = changes.filter(F.col("process_stage").isin(stages)).groupBy("lapp_id", "process_stage").agg(
        F.min("process_dt").alias("initiated_dt"), F.max("process_dt").alias("_last"),
        F.min(F.struct("id", "process_id", "updated_by", "process_status")).alias("_first"))
    work = started.filter(F.col("process_stage").isin(stages)).groupBy("lapp_id", "process_stage").agg(
        F.min("process_dt").alias("_work"))
    per_stage = per_stage.join(work, ["lapp_id", "process_stage"], "left")

    probes = per_stage.select("lapp_id", "process_stage", F.col("_last").alias("_key"), F.lit(0).alias("_kind"),
                              "initiated_dt", "_work", "_first")
    events = changes.select("lapp_id", F.col("process_dt").alias("_key"), F.lit(1).alias("_kind"),
                            F.col("process_dt").alias("_evt"))
    order = Window.partitionBy("lapp_id").orderBy(F.col("_key").desc(), F.col("_kind").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = probes.unionByName(events, allowMissingColumns=True) \
        .withColumn("completion_dt", F.min("_evt").over(order)).filter(F.col("_kind") == 0)
    return merged.select(
        "lapp_id", stage_name[F.col("process_stage")].alias("process_name"),
        F.col("_first.process_id").alias("process_id"), F.col("_first.updated_by").alias("user"),
        F.col("process_stage").alias("process_type"), F.col("_first.process_status").alias("process_subtype"),
        "initiated_dt", F.coalesce("_work", "initiated_dt").alias("work_started_dt"), "completion_dt",
        F.when(F.col("completion_dt").isNotNull(), 1).otherwise(0).alias("completed"))


def bureau_pulls(meta: DataFrame) -> DataFrame:
    pulls = meta.filter(F.col("process_type").isin(list(BUREAU_COST))).withColumn(
        "lapp_id", F.when(F.coalesce(F.trim("lapp_id"), F.lit("")) == "", F.lit("external")).otherwise(F.col("lapp_id")))
    cost = F.create_map(*[x for k, v in BUREAU_COST.items() for x in (F.lit(k), F.lit(v))])
    g = pulls.groupBy("lapp_id", F.col("process_type").alias("process_name"), "process_id").agg(
        F.min(F.struct("process_dt", "updated_by")).alias("_first"))
    dt = F.col("_first.process_dt")
    return g.select(
        "lapp_id", "process_id", "process_name", F.lit("Bureau").alias("process_type"),
        F.lit(None).cast("string").alias("process_subtype"), F.col("_first.updated_by").alias("user"),
        F.lit(1).alias("completed"), cost[F.col("process_name")].cast("int").alias("cost"),
        F.col("process_name").alias("vendor"), dt.alias("initiated_dt"), dt.alias("work_started_dt"),
        dt.alias("completion_dt"))


PROCESS_COLUMNS = ("object_id", "lapp_id", "process_id", "user", "process_name", "process_type",
                   "process_subtype", "completed", "cost", "vendor", "initiated_dt", "work_started_dt",
                   "completion_dt")


def process_table(log: DataFrame, meta: DataFrame) -> DataFrame:
    """Bureau pulls and stage turnarounds, one row per (object, process name, process id).

    Where both give a key the bureau row wins; a NULL process id is one key value.
    """
    bureau = bureau_pulls(meta).withColumn("_prio", F.lit(0))
    stages = stage_turnaround(log).withColumns({
        "cost": F.lit(None).cast("int"), "vendor": F.lit(None).cast("string"), "_prio": F.lit(1)})
    rows = bureau.unionByName(stages).withColumn("object_id", F.col("lapp_id"))
    cols = [c for c in PROCESS_COLUMNS if c not in ("object_id", "process_name", "process_id")]
    best = F.min_by(F.struct(*cols), F.struct("_prio", *cols))
    return rows.groupBy("object_id", "process_name", "process_id").agg(best.alias("_b")).select(
        "object_id", "_b.lapp_id", "process_id", "_b.user", "process_name", "_b.process_type",
        "_b.process_subtype", "_b.completed", "_b.cost", "_b.vendor", "_b.initiated_dt",
        "_b.work_started_dt", "_b.completion_dt")


def funnel_daily(milestones: DataFrame) -> DataFrame:
    stacked = milestones.select("lapp_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("milestone"), F.col(n).alias("ts")) for n in MILESTONE_NAMES])).alias("m"))
    return stacked.filter(F.col("m.ts").isNotNull()).groupBy(
        F.to_date("m.ts").alias("day"), F.col("m.milestone").alias("milestone")).agg(
        F.count("*").alias("applications"))


def turnaround_quantiles(turnaround: DataFrame) -> DataFrame:
    done = turnaround.filter(F.col("completed") == 1).withColumn(
        "hours", (F.unix_timestamp("completion_dt") - F.unix_timestamp("initiated_dt")) / 3600.0)
    return done.groupBy("process_name").agg(
        F.count("*").alias("completed_count"),
        F.percentile_approx("hours", 0.5, 10000).cast("double").alias("p50_hours"),
        F.percentile_approx("hours", 0.9, 10000).cast("double").alias("p90_hours"),
        F.avg("hours").cast("double").alias("avg_hours"))


# --------------------------------------------------------------------------------------------
# Query entry points.

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "process_turnaround")


def application_funnel_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time each application first reached each funnel milestone."""
    return funnel_milestones(_log(spark, tables_dir))


def application_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last activity of each application and who rejected it."""
    return activity_span(_log(spark, tables_dir))


def application_stage_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initiation, work start and completion per application and credit stage."""
    return stage_turnaround(_log(spark, tables_dir))


def application_bureau_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One completed bureau process row per credit-bureau pull, with its cost."""
    return bureau_pulls(read_table(spark, tables_dir, "process_meta"))


def process_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The process table: bureau pulls and stage turnarounds of all applications."""
    return process_table(_log(spark, tables_dir), read_table(spark, tables_dir, "process_meta"))


def application_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications reaching each funnel milestone per day."""
    return funnel_daily(funnel_milestones(_log(spark, tables_dir)))


def stage_turnaround_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile hours per credit stage, with the exact mean."""
    return turnaround_quantiles(stage_turnaround(_log(spark, tables_dir)))


def channel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications, approvals, rejections and approval rate per acquisition channel."""
    from lendlake.plans.origination.attributes import current_values, plain_fields

    apps = plain_fields(current_values(read_table(spark, tables_dir, "lapp_meta"), "lapp"))
    done = funnel_milestones(_log(spark, tables_dir)).select("lapp_id", "approval_done_dt")
    t = apps.join(done, "lapp_id", "left")
    return t.groupBy(F.coalesce(norm("channel_code"), F.lit("")).alias("channel")).agg(
        F.count("*").alias("applications"),
        F.count("approval_done_dt").alias("approved"),
        F.count(F.when(norm("current_stage") == "rejected", 1)).alias("rejected"),
    ).withColumn("approval_rate", (F.col("approved") / F.col("applications")).cast("double"))


def publish_process_table(spark: SparkSession, table_dir: str, rebuilt: DataFrame, apps: DataFrame) -> int:
    """Replace the process rows of the rebuilt applications (``apps.object_id``), each key once."""
    from lendlake.sources import sinks

    rows = rebuilt.dropDuplicates(["object_id", "process_name", "process_id"])
    return sinks.publish(spark, table_dir,
                         lambda current: sinks.replace_by_key(current, rows, ["object_id"], apps))


def queue_application_changes(spark: SparkSession, queue_dir: str, seed: DataFrame) -> int:
    """Append seed rows to the application change queue, skipping objects already queued."""
    from lendlake.sources import sinks

    return sinks.append_missing(spark, queue_dir, seed, ["object_id"])
