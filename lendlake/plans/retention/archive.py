"""Retention: archive stale applications and leads to JSON, purge junk, sweep orphans.

Each job returns the rows it selects (archive rows, stubs or orphans). Applying a job to the
stores is a separate, explicit step (:func:`apply_archive`, :func:`apply_purge`) that returns
the new table states; writing them is done with the sinks, archive first.

An archive document packs all attribute rows of one object into a sorted JSON array. The
array is bounded by the object's own attribute history.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import APP_AS_OF
from lendlake.functions.dates import parse_date
from lendlake.functions.text import norm_r
from lendlake.operators.eav import pivot_values
from lendlake.plans.origination.attributes import current_values
from lendlake.session import materialize
from lendlake.sources import sinks
from lendlake.sources.tables import read_table

# Default cutoffs at the default observation time: 15 days, 4 months, a fixed date, 5 days.
INCOMPLETE_CUTOFF = date(2023, 12, 17)
REJECTED_CUTOFF = date(2023, 9, 1)
LEAD_CUTOFF = date(2020, 7, 1)
JUNK_CUTOFF = date(2023, 12, 27)


def _is(c: str | Column, *values: str) -> Column:
    return F.coalesce(norm_r(c).isin([v.lower() for v in values]), F.lit(False))


def pack_attributes(eav: DataFrame) -> DataFrame:
    """(object_id, doc): the object's distinct attribute rows as a compact JSON array, sorted by
    meta_key, coll_id, coll_type, meta_value, with NULL kept as JSON null."""
    rows = F.array_sort(F.collect_set(F.struct("meta_key", "coll_id", "coll_type", "meta_value")))
    ordered = F.transform(rows, lambda r: F.struct(r["coll_id"].alias("coll_id"), r["coll_type"].alias("coll_type"),
                                                  r["meta_key"].alias("meta_key"), r["meta_value"].alias("meta_value")))
    return eav.groupBy("object_id").agg(
        F.to_json(ordered, {"ignoreNullFields": "false"}).alias("doc"))


def last_activity(log: DataFrame) -> DataFrame:
    return log.groupBy(F.col("lapp_id").alias("object_id")).agg(F.max("process_dt").alias("_last_activity"))


def select_applications(meta: DataFrame, log: DataFrame, stage: str, cutoff: date,
                        statuses: tuple[str, ...] | None = None) -> DataFrame:
    """Unarchived applications in ``stage`` (and one of ``statuses``), created and last active
    by ``cutoff``."""
    cur = current_values(meta, "lapp")
    w = pivot_values(cur, {k: F.col("meta_key") == k for k in ("lapp_id", "lapp_stage", "lapp_status",
                                                                "is_archived", "lapp_date")})
    has_id = cur.filter(F.col("meta_key") == "lapp_id").select("object_id").distinct()
    cond = (_is("lapp_stage", stage) & ~_is("is_archived", "yes")
            & (parse_date(F.col("lapp_date")) <= F.lit(cutoff))
            & (F.to_date("_last_activity") <= F.lit(cutoff)))
    if statuses:
        cond = cond & _is("lapp_status", *statuses)
    return (w.join(has_id, "object_id", "left_semi").join(last_activity(log), "object_id")
            .filter(cond).select("object_id", parse_date(F.col("lapp_date")).alias("lapp_date"), "lapp_stage"))


def archive_rows(selected: DataFrame, meta: DataFrame, as_of: datetime = APP_AS_OF, kind: str = "lapp") -> DataFrame:
    docs = pack_attributes(meta.join(selected.select("object_id"), "object_id", "left_semi"))
    t = selected.join(docs, "object_id", "left")
    cols = [F.col("object_id").alias(f"{kind}_id"), F.col(f"{kind}_date"),
            F.lit(as_of).cast("timestamp_ntz").alias("stamp")]
    if kind == "lapp":
        cols.append("lapp_stage")
    return t.select(*cols, F.col("doc").alias(f"{kind}_meta"), F.lit(1).alias(f"is_{kind}_meta"),
                    F.lit(1).alias(f"{kind}_meta_deleted"))


def apply_archive(meta: DataFrame, archived: DataFrame, as_of: datetime = APP_AS_OF,
                  kind: str = "lapp") -> DataFrame:
    """The attribute store after archiving: archived objects keep only their id row, plus a new
    ``is_archived = 'yes'`` row."""
    ids = archived.select(F.col(f"{kind}_id").alias("object_id"))
    keep = (F.col("coll_id") == kind) & (F.col("meta_key") == f"{kind}_id")
    touched = meta.join(ids, "object_id", "left_semi").filter(keep)
    untouched = meta.join(ids, "object_id", "left_anti")
    return untouched.unionByName(touched).unionByName(archived_flags(ids, as_of, kind).select(*meta.columns))


def archived_flags(ids: DataFrame, as_of: datetime = APP_AS_OF, kind: str = "lapp") -> DataFrame:
    """The attribute row that marks each object of ``ids`` as archived."""
    return ids.select("object_id", F.lit(kind).alias("coll_id"), F.lit("application_details").alias("coll_type"),
                      F.lit("is_archived").alias("meta_key"), F.lit("yes").alias("meta_value"),
                      F.lit(None).cast("string").alias("updated_by"), F.lit(as_of).cast("timestamp_ntz").alias("stamp"))


def junk_stubs(meta: DataFrame, stage: str = "junk", cutoff: date = JUNK_CUTOFF,
               as_of: datetime = APP_AS_OF) -> DataFrame:
    cur = current_values(meta, "lapp")
    w = pivot_values(cur, {k: F.col("meta_key") == k for k in ("lapp_stage", "is_archived", "lapp_date")})
    has_id = cur.filter(F.col("meta_key") == "lapp_id").select("object_id").distinct()
    sel = w.join(has_id, "object_id", "left_semi").filter(
        _is("lapp_stage", stage) & ~_is("is_archived", "yes") & (parse_date(F.col("lapp_date")) <= F.lit(cutoff)))
    return sel.select(F.col("object_id").alias("lapp_id"), parse_date(F.col("lapp_date")).alias("lapp_date"),
                      F.lit(as_of).cast("timestamp_ntz").alias("stamp"), "lapp_stage",
                      F.lit(None).cast("string").alias("lapp_meta"), F.lit(0).alias("is_lapp_meta"),
                      F.lit(1).alias("lapp_meta_deleted"))


def apply_purge(meta: DataFrame, stubs: DataFrame) -> DataFrame:
    """The attribute store without any row of the purged objects."""
    return meta.join(stubs.select(F.col("lapp_id").alias("object_id")), "object_id", "left_anti")


def orphans(meta: DataFrame) -> DataFrame:
    rows = meta.filter(F.col("coll_id") == "lapp")
    cur = current_values(meta, "lapp")
    archived = cur.filter((F.col("meta_key") == "is_archived") & _is("meta_value", "yes")).select("object_id")
    with_id = rows.filter(F.col("meta_key") == "lapp_id").select("object_id")
    return (rows.join(with_id, "object_id", "left_anti").join(archived, "object_id", "left_anti")
            .groupBy("object_id").agg(F.count("*").alias("attribute_rows"), F.max("stamp").alias("last_stamp")))


def remove_objects(table: DataFrame, ids: DataFrame, key: str = "lapp_id") -> DataFrame:
    """``table`` without the rows whose ``key`` is one of ``ids.object_id``."""
    return table.join(ids.select(F.col("object_id").alias(key)), key, "left_anti")


# --------------------------------------------------------------------------------------------
# The nightly run: both application archives and the junk purge, decided from the same tables.

def retention_choice(meta: DataFrame, log: DataFrame, archive: DataFrame) -> DataFrame:
    """(object_id, object_date, stage, is_meta): applications to archive (1) or purge (0).

    Applications that the archive already holds are left alone: their stored document may not
    contain what the attribute store has gained since.
    """
    incomplete = select_applications(meta, log, "incomplete-application", INCOMPLETE_CUTOFF, ("your-needs", "no-offers"))
    rejected = select_applications(meta, log, "rejected", REJECTED_CUTOFF)
    columns = [F.col("lapp_date").alias("object_date"), F.col("lapp_stage").alias("stage")]
    chosen = incomplete.unionByName(rejected).select("object_id", *columns, F.lit(1).alias("is_meta")).unionByName(
        junk_stubs(meta).select(F.col("lapp_id").alias("object_id"), *columns, F.lit(0).alias("is_meta")))
    return chosen.join(archive.filter(F.col("object_type") == "lapp"), "object_id", "left_anti")


def archive_entries(choice: DataFrame, meta: DataFrame, as_of: datetime = APP_AS_OF) -> DataFrame:
    """Archive rows of the chosen applications: a document for archived ones, a stub for purged ones."""
    packed = choice.filter("is_meta = 1").select("object_id")
    docs = pack_attributes(meta.join(packed, "object_id", "left_semi"))
    return choice.join(docs, "object_id", "left").select(
        "object_id", F.lit("lapp").alias("object_type"), "object_date", F.lit(as_of).cast("timestamp_ntz").alias("stamp"),
        "stage", F.col("doc").alias("meta"), "is_meta", F.lit(1).alias("meta_deleted"))


def apply_retention(meta: DataFrame, choice: DataFrame, as_of: datetime = APP_AS_OF) -> DataFrame:
    """The attribute store after a run: purged applications are gone, archived ones keep their id
    rows and gain ``is_archived = 'yes'``, all other rows stay as they are."""
    id_row = (F.col("coll_id") == "lapp") & (F.col("meta_key") == "lapp_id")
    kept = meta.join(choice.select("object_id", "is_meta"), "object_id", "left").filter(
        F.col("is_meta").isNull() | ((F.col("is_meta") == 1) & id_row)).select(*meta.columns)
    return kept.unionByName(archived_flags(choice.filter("is_meta = 1"), as_of))


def publish_retention(spark: SparkSession, tables_dir: str, archive_dir: str, store_dir: str, table_dir: str,
                      personal_dir: str, as_of: datetime = APP_AS_OF) -> None:
    """Write one nightly run to versioned tables, the archive before anything is removed.

    The attribute store and the process log are read from ``tables_dir``. What is archived already is
    decided by the archive that the run adds to; only the first run takes it from ``tables_dir``. So
    attributes are removed only with the document that this run writes of them. The application table
    gets its archive flags and loses purged rows, as does the personal table.
    """
    meta, log = (read_table(spark, tables_dir, name) for name in ("lapp_meta", "process_turnaround"))
    if sinks.newest_version(spark, archive_dir) is None:
        sinks.publish(spark, archive_dir, lambda _: read_table(spark, tables_dir, "object_archive"))
    archive = sinks.read_latest(spark, archive_dir)
    entries = materialize(archive_entries(retention_choice(meta, log, archive), meta, as_of))
    purged = entries.filter("is_meta = 0")
    flags = entries.filter("is_meta = 1").select(F.col("object_id").alias("lapp_id"), F.lit("yes").alias("is_archived"))
    sinks.append_missing(spark, archive_dir, entries, ["object_id", "object_type"])
    sinks.publish(spark, store_dir, lambda _: apply_retention(meta, entries, as_of))
    sinks.publish(spark, table_dir, lambda current: remove_objects(
        sinks.update_from(current, flags, ["lapp_id"], ["is_archived"]), purged))
    sinks.publish(spark, personal_dir, lambda current: remove_objects(current, purged))


def publish_sweep(spark: SparkSession, table_dirs: list[str], store: DataFrame) -> None:
    """Take the orphaned applications of ``store`` out of the application and personal tables."""
    gone = materialize(orphans(store))
    for folder in table_dirs:
        sinks.publish(spark, folder, lambda current: remove_objects(current, gone))


# --------------------------------------------------------------------------------------------
# Reading the archive back.

def _document_reader():
    """A function from documents to lists of attribute rows, NULL for unreadable documents.

    The built-in JSON functions rewrite numbers (1.50 becomes 1.5) and accept text after the
    array's end, so documents are read by Python's strict parser. Built in a closure so that it
    ships to Python workers by value.
    """
    fields = ("coll_id", "coll_type", "meta_key", "meta_value")

    def text(value):
        import json

        if value is None:
            return None
        if not isinstance(value, str):
            value = json.dumps(value, ensure_ascii=False)
        return value.encode("utf-8", "replace").decode("utf-8")  # half a surrogate pair has no UTF-8 form

    def reject(constant):
        raise ValueError(constant)

    def read(doc):
        import json

        try:
            rows = json.loads(doc, parse_int=str, parse_float=str, parse_constant=reject)
        except (TypeError, ValueError, RecursionError):
            return None
        if not isinstance(rows, list) or not all(isinstance(row, dict) for row in rows):
            return None
        return [{name: text(row.get(name)) for name in fields} for row in rows]

    # Without Arrow, a worker holds the attributes of a hundred documents at a time rather than of ten thousand.
    return F.udf(read, "array<struct<coll_id string, coll_type string, meta_key string, meta_value string>>", useArrow=False)


def read_documents(archive: DataFrame) -> DataFrame:
    """Archive rows with a document, and its attribute rows in ``rows`` (NULL if it is unreadable)."""
    return archive.filter(F.col("meta").isNotNull()).select(
        "object_id", "object_type", F.col("stamp").alias("archived_at"), "meta", _document_reader()("meta").alias("rows"))


def restored_attributes(documents: DataFrame) -> DataFrame:
    """One row per attribute row of the readable documents."""
    return documents.select("object_id", "object_type", "archived_at", F.inline("rows"))


def unreadable_documents(documents: DataFrame) -> DataFrame:
    """Documents that are not a complete JSON array of objects, with the id of their object."""
    return documents.filter(F.col("rows").isNull()).drop("rows")


def publish_restore(spark: SparkSession, tables_dir: str, restored_dir: str, quarantine_dir: str) -> None:
    """Write the attribute rows of all archive documents, and apart from them the unreadable documents."""
    documents = materialize(read_documents(read_table(spark, tables_dir, "object_archive")))
    sinks.publish(spark, quarantine_dir, lambda _: unreadable_documents(documents))
    sinks.publish(spark, restored_dir, lambda _: restored_attributes(documents))


# --------------------------------------------------------------------------------------------
# Query entry points.

def archive_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribute rows packed in every readable archive document."""
    return restored_attributes(read_documents(read_table(spark, tables_dir, "object_archive")))


def retention_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribute store as the nightly archive and purge leave it."""
    meta = read_table(spark, tables_dir, "lapp_meta")
    choice = retention_choice(meta, read_table(spark, tables_dir, "process_turnaround"),
                              read_table(spark, tables_dir, "object_archive"))
    return apply_retention(meta, choice)


def archive_incomplete_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stale incomplete applications packed into archive rows."""
    meta = read_table(spark, tables_dir, "lapp_meta")
    sel = select_applications(meta, read_table(spark, tables_dir, "process_turnaround"),
                              "incomplete-application", INCOMPLETE_CUTOFF, ("your-needs", "no-offers"))
    return archive_rows(sel, meta)


def archive_rejected_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected applications older than four months packed into archive rows."""
    meta = read_table(spark, tables_dir, "lapp_meta")
    sel = select_applications(meta, read_table(spark, tables_dir, "process_turnaround"), "rejected",
                              REJECTED_CUTOFF)
    return archive_rows(sel, meta)


def archive_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old leads packed into archive rows."""
    meta = read_table(spark, tables_dir, "lead_meta")
    cur = current_values(meta, "lead")
    w = pivot_values(cur, {k: F.col("meta_key") == k for k in ("is_archived", "lead_date")})
    has_id = cur.filter(F.col("meta_key") == "lead_id").select("object_id").distinct()
    sel = w.join(has_id, "object_id", "left_semi").filter(
        ~_is("is_archived", "yes") & (parse_date(F.col("lead_date")) <= F.lit(LEAD_CUTOFF))).select(
        "object_id", parse_date(F.col("lead_date")).alias("lead_date"))
    return archive_rows(sel, meta, kind="lead")


def purge_junk_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive stubs of junk applications older than five days."""
    return junk_stubs(read_table(spark, tables_dir, "lapp_meta"))


def sweep_orphan_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unarchived application objects with attributes but no application id."""
    return orphans(read_table(spark, tables_dir, "lapp_meta"))


def publish_archive(spark: SparkSession, archive_dir: str, store_dir: str, rows: DataFrame, store: DataFrame,
                    as_of: datetime = APP_AS_OF, kind: str = "lapp", table_dir: str | None = None) -> tuple[int, int]:
    """Write the archive first, then the attribute store without what the archive now holds.

    Ids that were archived before are skipped altogether: their stored document stays, and so do
    their attributes, which it may not contain. With ``table_dir`` the versioned application or
    lead table gets ``is_archived = 'yes'`` for the archived ids. Returns the version numbers of
    the archive and the store.
    """
    key = f"{kind}_id"
    archived = sinks.read_latest(spark, archive_dir)
    fresh = materialize(rows if archived is None else rows.join(archived.select(key), key, "left_anti").select(rows.columns))
    a = sinks.append_missing(spark, archive_dir, fresh, [key])
    s = sinks.publish(spark, store_dir, lambda _: apply_archive(store, fresh, as_of, kind))
    if table_dir:
        flags = fresh.select(key, F.lit("yes").alias("is_archived"))
        sinks.publish(spark, table_dir, lambda current: sinks.update_from(current, flags, [key], ["is_archived"]))
    return a, s


def publish_purge(spark: SparkSession, archive_dir: str, store_dir: str, table_dirs: list[str], stubs: DataFrame,
                  store: DataFrame) -> None:
    """Write the stubs of purged applications, then take them out of the store and of the
    application and personal tables."""
    stubs = materialize(stubs)
    sinks.append_missing(spark, archive_dir, stubs, ["lapp_id"])
    sinks.publish(spark, store_dir, lambda _: apply_purge(store, stubs))
    gone = stubs.select(F.col("lapp_id").alias("object_id"))
    for folder in table_dirs:
        sinks.publish(spark, folder, lambda current: remove_objects(current, gone))
