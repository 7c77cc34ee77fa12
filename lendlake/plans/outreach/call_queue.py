"""Call-centre queue: pick stalled applications and leads, resolve duplicates, enqueue, close.

The queue refresh is one decision over the current attribute values and the current queue:

1. candidates: applications and leads initiated for outreach, in a callable stage, with a
   valid mobile, recently active (applications also idle for over 30 minutes), not queued;
2. one candidate per mobile (the lowest id), with ``open_count`` = candidates with that mobile
   times open queue rows with that mobile; candidates need a call-centre agency;
3. candidates whose mobile belongs to an application already in credit processing are dropped;
4. ``open_count > 1``: a lead is logged as a discarded duplicate; an application closes the
   mobile's queue rows instead of being queued;
5. ``open_count = 0``: a new open queue row;
6. queue rows of applications that moved past the callable stages are closed.

Everything is joins and aggregates keyed by object or mobile; candidates are one per mobile,
so joining them to the queue by mobile adds at most the queue's own rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import APP_AS_OF
from lendlake.functions.dates import parse_date, parse_ts, within_lookback
from lendlake.functions.text import is_blank, mobile_validity, norm_r
from lendlake.operators.eav import pivot_values
from lendlake.plans.origination.attributes import current_values
from lendlake.session import materialize
from lendlake.sources import sinks
from lendlake.sources.tables import read_table

CALLABLE_STAGES = ("incomplete-application", "channel-app")
IN_CREDIT_STAGES = ("credit-appraisal", "cpv", "credit-decision", "credit-approval")
LOOKBACK_DAYS = 30
IDLE_MINUTES = 30

CANDIDATE_COLUMNS = ("object_id", "object_type", "mobile_number", "open_count", "agency")
QUEUE_COLUMNS = ("object_id", "object_type", "mobile_number", "agency", "stage", "status", "reason",
                 "personal_email", "channel_code", "product", "loan_city", "object_date", "email_count",
                 "sms_count", "calling_count", "calling_start_date", "calling_end_date")


def _is(c: str | Column, *values: str) -> Column:
    return F.coalesce(norm_r(c).isin(list(values)), F.lit(False))


def _fields(cur: DataFrame, keys: list[str]) -> DataFrame:
    return pivot_values(cur, {k: F.col("meta_key") == k for k in keys})


def _pick_per_mobile(cands: DataFrame, queue: DataFrame, agencies: DataFrame, kind: str) -> DataFrame:
    per_mobile = cands.groupBy("mobile_number").agg(F.min("object_id").alias("object_id"),
                                                    F.count("*").alias("_n"))
    open_rows = queue.filter(_is("stage", "open")).groupBy("mobile_number").agg(F.count("*").alias("_open"))
    agency = agencies.groupBy("object_id").agg(F.min("agency").alias("agency"))
    return (per_mobile.join(open_rows, "mobile_number", "left")
            .join(agency, "object_id")
            .select("object_id", F.lit(kind).alias("object_type"), "mobile_number",
                    (F.col("_n") * F.coalesce("_open", F.lit(0))).cast("long").alias("open_count"), "agency"))


def _recent(turnaround_end: Column, as_of: datetime) -> Column:
    return within_lookback(parse_ts(turnaround_end), LOOKBACK_DAYS, as_of)


def application_candidates(lapp_cur: DataFrame, queue: DataFrame, agencies: DataFrame,
                           as_of: datetime = APP_AS_OF) -> DataFrame:
    w = _fields(lapp_cur, ["cc_queue", "lapp_stage", "lapp_status", "mobile_number", "turnaround_end"])
    te = parse_ts(F.col("turnaround_end"))
    idle = F.expr(f"timestampdiff(MINUTE, __te, TIMESTAMP'{as_of:%Y-%m-%d %H:%M:%S}')")
    queued = queue.filter(_is("object_type", "lapp")).select("object_id").distinct()
    cands = (
        w.withColumn("__te", te)
        .filter(_is("cc_queue", "initiated") & _is("lapp_stage", *CALLABLE_STAGES)
                & F.col("lapp_status").isNotNull() & ~_is("lapp_status", "no-offers")
                & ~is_blank("mobile_number") & (mobile_validity("mobile_number") == "valid")
                & _recent(F.col("turnaround_end"), as_of) & (idle >= IDLE_MINUTES + 1))
        .join(queued, "object_id", "left_anti")
    )
    return _pick_per_mobile(cands, queue, agencies, "lapp")


def lead_candidates(lead_cur: DataFrame, lapp_cur: DataFrame, queue: DataFrame, agencies: DataFrame,
                    as_of: datetime = APP_AS_OF) -> DataFrame:
    w = _fields(lead_cur, ["cc_queue", "lead_stage", "mobile_number", "turnaround_end"])
    queued = queue.filter(_is("object_type", "lead")).select("object_id").distinct()
    named = lapp_cur.filter((F.col("meta_key") == "lead_id") & F.col("meta_value").isNotNull()).select(
        F.col("meta_value").alias("object_id")).distinct()
    cands = (
        w.filter(_is("cc_queue", "initiated") & _is("lead_stage", "lead")
                 & ~is_blank("mobile_number") & (mobile_validity("mobile_number") == "valid")
                 & _recent(F.col("turnaround_end"), as_of))
        .join(queued, "object_id", "left_anti")
        .join(named, "object_id", "left_anti")
    )
    return _pick_per_mobile(cands, queue, agencies, "lead")


def suppress_in_progress(cands: DataFrame, lapp_cur: DataFrame) -> DataFrame:
    w = _fields(lapp_cur, ["lapp_stage", "mobile_number"])
    busy = w.filter(_is("lapp_stage", *IN_CREDIT_STAGES) & F.col("mobile_number").isNotNull()).select(
        "mobile_number").distinct()
    return cands.join(busy, "mobile_number", "left_anti").select(*CANDIDATE_COLUMNS)


def duplicate_resolution(cands: DataFrame, queue: DataFrame) -> DataFrame:
    dup = cands.filter(F.col("open_count") > 1)
    leads = dup.filter(F.col("object_type") == "lead").select(
        "object_id", "object_type", "mobile_number", "agency", F.lit("closed").alias("stage"),
        F.lit("Discarded").alias("status"), F.lit("Duplicate Entry").alias("reason"), F.lit("insert").alias("action"))
    mobiles = dup.filter(F.col("object_type") == "lapp").select("mobile_number").distinct()
    closes = queue.join(mobiles, "mobile_number", "left_semi").groupBy("object_id", "object_type").agg(
        F.min("mobile_number").alias("mobile_number"), F.min("agency").alias("agency")).select(
        "object_id", "object_type", "mobile_number", "agency", F.lit("closed").alias("stage"),
        F.lit("Discarded").alias("status"), F.lit("New Application").alias("reason"), F.lit("update").alias("action"))
    return leads.unionByName(closes)


def enqueue(cands: DataFrame, lapp_cur: DataFrame, lead_cur: DataFrame) -> DataFrame:
    """New open queue rows for candidates whose mobile has no open call."""
    new = cands.filter(F.col("open_count") == 0)

    def details(cur: DataFrame, kind: str, date_key: str) -> DataFrame:
        cur = cur.join(new.filter(F.col("object_type") == kind).select("object_id"), "object_id", "left_semi")
        keys = ["personal_email", "loan_city", date_key, "channel_code", "req_scheme_id"]
        w = pivot_values(cur, {k: F.col("meta_key") == k for k in keys}, value=F.coalesce("meta_value", F.lit("")))
        app = kind == "lapp"
        return w.select(
            "object_id", F.lit(kind).alias("object_type"), "personal_email", "loan_city",
            parse_date(F.col(date_key)).alias("object_date"),
            (F.col("channel_code") if app else F.lit(None).cast("string")).alias("channel_code"),
            (F.col("req_scheme_id") if app else F.lit(None).cast("string")).alias("product"))

    info = details(lapp_cur, "lapp", "lapp_date").unionByName(details(lead_cur, "lead", "lead_date"))
    return new.join(info, ["object_id", "object_type"], "left").select(
        "object_id", "object_type", "mobile_number", "agency", F.lit("open").alias("stage"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("reason"),
        "personal_email", "channel_code", "product", "loan_city", "object_date",
        F.lit(0).alias("email_count"), F.lit(0).alias("sms_count"), F.lit(0).alias("calling_count"),
        F.lit(None).cast("timestamp_ntz").alias("calling_start_date"),
        F.lit(None).cast("timestamp_ntz").alias("calling_end_date"))


def close_moved_ahead(lapp_cur: DataFrame, queue: DataFrame) -> DataFrame:
    w = _fields(lapp_cur, ["cc_queue", "lapp_stage"])
    has_queue_attr = lapp_cur.filter(F.col("meta_key") == "cc_queue").select("object_id").distinct()
    moved = w.join(has_queue_attr, "object_id", "left_semi").filter(
        F.col("lapp_stage").isNotNull() & ~_is("lapp_stage", *CALLABLE_STAGES)).select("object_id")
    rows = queue.join(moved, "object_id", "left_semi").filter(~_is("stage", "closed"))
    return rows.select(
        "object_id", "object_type", "mobile_number", "agency", F.lit("closed").alias("stage"),
        F.lit("do-not-call").alias("status"), F.lit("Application moved ahead").alias("reason"),
        "object_date", "calling_count").distinct()


def queue_load(queue: DataFrame) -> DataFrame:
    return queue.groupBy("agency", "stage").agg(
        F.count("*").alias("queue_rows"),
        F.count_distinct("object_id", "object_type").alias("objects"),
        F.count_distinct("mobile_number").alias("mobiles"),
        F.coalesce(F.sum("calling_count"), F.lit(0)).cast("long").alias("calls"),
        F.max("calling_end_date").alias("last_call_end"))


def refreshed_queue(queue: DataFrame, dups: DataFrame, enqueued: DataFrame, moved: DataFrame) -> DataFrame:
    """The queue after one refresh: updates applied by (object, type), new rows inserted once.

    Existing rows win over inserts with the same (object_id, object_type).
    """
    updates = (dups.filter(F.col("action") == "update").select("object_id", "object_type", "stage", "status", "reason")
               .unionByName(moved.select("object_id", "object_type", "stage", "status", "reason"))
               .groupBy("object_id", "object_type").agg(F.min(F.struct("stage", "status", "reason")).alias("_u")))
    updated = queue.join(updates, ["object_id", "object_type"], "left").select(
        *[F.when(F.col("_u").isNotNull(), F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c)
          if c in ("stage", "status", "reason") else F.col(c) for c in QUEUE_COLUMNS])
    inserts = dups.filter(F.col("action") == "insert").select(
        "object_id", "object_type", "mobile_number", "agency", "stage", "status", "reason").unionByName(
        enqueued, allowMissingColumns=True)
    inserts = inserts.join(queue.select("object_id", "object_type").distinct(), ["object_id", "object_type"],
                           "left_anti").dropDuplicates(["object_id", "object_type"])
    inserts = inserts.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("email_count", "sms_count", "calling_count")})
    return updated.unionByName(inserts.select(*QUEUE_COLUMNS))


def attribute_sync(cands: DataFrame, enqueued: DataFrame, lapp_cur: DataFrame, lead_cur: DataFrame) -> DataFrame:
    """Which objects get a new ``cc_queue`` value: ``object_id, object_type, old_value, new_value``.

    'open' for enqueued objects. 'closed' for all objects that share the mobile of a duplicate
    candidate of their own type, and for applications past the callable stages. Objects without
    the attribute, or that have the value already, are left alone.
    """
    def current(cur: DataFrame, kind: str) -> DataFrame:
        names = ["cc_queue", "mobile_number", "lapp_stage"]
        listed = cur.filter(F.col("meta_key") == "cc_queue").select("object_id").distinct()
        return listed.join(_fields(cur, names), "object_id", "left").withColumn("object_type", F.lit(kind))

    objects = current(lapp_cur, "lapp").unionByName(current(lead_cur, "lead"))
    duplicates = cands.filter(F.col("open_count") > 1).select("mobile_number", "object_type", F.lit(True).alias("dup")).distinct()
    queued = enqueued.select("object_id", "object_type", F.lit(True).alias("queued")).distinct()
    moved = ((F.col("object_type") == "lapp") & F.col("lapp_stage").isNotNull()
             & ~_is("lapp_stage", *CALLABLE_STAGES))
    new = F.when(F.col("dup") | moved, F.lit("closed")).when(F.col("queued"), F.lit("open"))
    return (objects.join(duplicates, ["mobile_number", "object_type"], "left")
            .join(queued, ["object_id", "object_type"], "left")
            .select("object_id", "object_type", F.col("cc_queue").alias("old_value"), new.alias("new_value"))
            .filter(F.col("new_value").isNotNull()
                    & ~F.coalesce(norm_r("old_value") == F.col("new_value"), F.lit(False))))


def queue_attribute_rows(changes: DataFrame, as_of: datetime = APP_AS_OF) -> DataFrame:
    """Attribute rows that record the changes of :func:`attribute_sync`, to append to the stores."""
    return changes.select(
        "object_id", F.col("object_type").alias("coll_id"), F.col("object_type").alias("coll_type"),
        F.lit("cc_queue").alias("meta_key"), F.col("new_value").alias("meta_value"),
        F.lit("call_queue").alias("updated_by"), F.lit(as_of).cast("timestamp_ntz").alias("stamp"))


# --------------------------------------------------------------------------------------------
# Query entry points.

class _Inputs:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.lapp = current_values(read_table(spark, tables_dir, "lapp_meta"), "lapp")
        self.lead = current_values(read_table(spark, tables_dir, "lead_meta"), "lead")
        self.queue = read_table(spark, tables_dir, "callcenter_queue")
        self.agencies = read_table(spark, tables_dir, "call_center_agencies")

    def candidates(self) -> DataFrame:
        apps = application_candidates(self.lapp, self.queue, self.agencies)
        leads = lead_candidates(self.lead, self.lapp, self.queue, self.agencies)
        return suppress_in_progress(apps.unionByName(leads), self.lapp)


def call_application_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stalled applications to call, one per mobile, with an agency."""
    i = _Inputs(spark, tables_dir)
    return application_candidates(i.lapp, i.queue, i.agencies)


def call_lead_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent leads to call, one per mobile, with an agency."""
    i = _Inputs(spark, tables_dir)
    return lead_candidates(i.lead, i.lapp, i.queue, i.agencies)


def call_suppress_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates left after dropping mobiles of applications in credit processing."""
    return _Inputs(spark, tables_dir).candidates()


def call_duplicate_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue inserts and updates for candidates whose mobile has several open calls."""
    i = _Inputs(spark, tables_dir)
    return duplicate_resolution(i.candidates(), i.queue)


def call_enqueue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New open queue rows for candidates whose mobile has no open call."""
    i = _Inputs(spark, tables_dir)
    return enqueue(i.candidates(), i.lapp, i.lead)


def call_close_moved_ahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open queue rows of applications past the callable stages, closed."""
    i = _Inputs(spark, tables_dir)
    return close_moved_ahead(i.lapp, i.queue)


def call_attribute_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications and leads whose ``cc_queue`` state a queue run changes."""
    i = _Inputs(spark, tables_dir)
    cands = i.candidates()
    return attribute_sync(cands, enqueue(cands, i.lapp, i.lead), i.lapp, i.lead)


def publish_queue_run(spark: SparkSession, tables_dir: str, queue_dir: str, lapp_dir: str, lead_dir: str,
                      as_of: datetime = APP_AS_OF) -> None:
    """Write one refresh: the queue, then the new ``cc_queue`` rows of both attribute stores.

    All three are decided from the same inputs before anything is written.
    """
    changes = materialize(queue_attribute_rows(call_attribute_sync(spark, tables_dir), as_of))
    refreshed = materialize(call_queue_refresh(spark, tables_dir))
    sinks.publish(spark, queue_dir, lambda _: refreshed)
    for kind, folder in (("lapp", lapp_dir), ("lead", lead_dir)):
        store = read_table(spark, tables_dir, f"{kind}_meta")
        rows = changes.filter(F.col("coll_id") == kind).select(*store.columns)
        sinks.publish(spark, folder, lambda _, store=store, rows=rows: store.unionByName(rows))


def agency_queue_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue rows, distinct contacts and call attempts per agency and stage."""
    return queue_load(read_table(spark, tables_dir, "callcenter_queue"))


def call_queue_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The call queue after one refresh (all steps above applied)."""
    i = _Inputs(spark, tables_dir)
    cands = i.candidates()
    return refreshed_queue(i.queue, duplicate_resolution(cands, i.queue), enqueue(cands, i.lapp, i.lead),
                           close_moved_ahead(i.lapp, i.queue))
