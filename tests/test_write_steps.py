"""Steps that write: archives, purges and call-queue runs, on rows made up for the tests."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lendlake.functions.text import mobile_validity
from lendlake.operators.eav import latest_attributes
from lendlake.plans.cms import revisions
from lendlake.plans.loans.observations import OBSERVATION_COLUMNS
from lendlake.plans.loans.reports import dense_number
from lendlake.plans.origination import datasets
from lendlake.plans.origination.attributes import clean_attributes, squads
from lendlake.plans.outreach import call_queue
from lendlake.plans.retention import archive
from lendlake.session import work_dir
from lendlake.sources import sinks
from lendlake.sources.tables import SCHEMAS, read_table
from lendlake.streaming.post_changes import log_post_changes

STAMP = datetime(2023, 1, 1)


def attributes(spark, objects: dict[str, dict[str, str]], kind: str = "lapp"):
    rows = [(object_id, kind, kind, key, value, None, STAMP)
            for object_id, values in objects.items() for key, value in values.items()]
    return spark.createDataFrame(rows, SCHEMAS[f"{kind}_meta"])


def test_archived_ids_keep_their_attributes(spark, tmp_path):
    store = attributes(spark, {name: {"lapp_id": name, "city": "X"} for name in ("old", "new", "live")})
    chosen = spark.createDataFrame([("old", date(2023, 1, 1), "s"), ("new", date(2023, 1, 1), "s")],
                                   "object_id string, lapp_date date, lapp_stage string")
    rows = archive.archive_rows(chosen, store)
    folders = [str(tmp_path / name) for name in ("archive", "store", "table")]
    sinks.write_version(rows.where("lapp_id = 'old'"), folders[0], 0)
    sinks.write_version(spark.createDataFrame([("old", "no"), ("new", "no")], "lapp_id string, is_archived string"), folders[2], 0)
    archive.publish_archive(spark, folders[0], folders[1], rows, store, table_dir=folders[2])
    archived, kept, table = (sinks.read_latest(spark, folder) for folder in folders)
    assert sorted(r.lapp_id for r in archived.collect()) == ["new", "old"]
    assert {(r.object_id, r.meta_key) for r in kept.collect()} == {
        ("old", "lapp_id"), ("old", "city"), ("live", "lapp_id"), ("live", "city"), ("new", "lapp_id"), ("new", "is_archived")}
    assert {tuple(r) for r in table.collect()} == {("old", "no"), ("new", "yes")}


def test_purged_applications_leave_only_a_stub(spark, tmp_path):
    store = attributes(spark, {"junk": {"lapp_id": "junk", "lapp_stage": "junk", "lapp_date": "2020-01-01"},
                               "live": {"lapp_id": "live", "lapp_stage": "cpv", "lapp_date": "2020-01-01"}})
    folders = [str(tmp_path / name) for name in ("archive", "store", "table")]
    sinks.write_version(spark.createDataFrame([("junk",), ("live",)], "lapp_id string"), folders[2], 0)
    archive.publish_purge(spark, *folders[:2], folders[2:], archive.junk_stubs(store), store)
    stubs, kept, table = (sinks.read_latest(spark, folder) for folder in folders)
    assert [r.lapp_id for r in stubs.collect()] == ["junk"]
    assert {r.object_id for r in kept.collect()} == {r.lapp_id for r in table.collect()} == {"live"}


def test_duplicates_close_only_their_own_type(spark):
    phone = "9000000001"
    lapp = latest_attributes(attributes(spark, {
        "A1": {"cc_queue": "initiated", "mobile_number": phone, "lapp_stage": "channel-app"},
        "A2": {"cc_queue": "Open ", "mobile_number": "9000000002", "lapp_stage": "cpv"},
        "A3": {"cc_queue": "closed", "mobile_number": phone, "lapp_stage": "channel-app"},
        "A4": {"mobile_number": phone, "lapp_stage": "cpv"},
        "A5": {"cc_queue": "initiated", "mobile_number": "9000000003", "lapp_stage": "channel-app"}}))
    lead = latest_attributes(attributes(spark, {"L1": {"cc_queue": "initiated", "mobile_number": phone}}, "lead"))
    cands = spark.createDataFrame([("A1", "lapp", phone, 2, "x"), ("A5", "lapp", "9000000003", 0, "x")],
                                  "object_id string, object_type string, mobile_number string, open_count long, agency string")
    changes = call_queue.attribute_sync(cands, call_queue.enqueue(cands, lapp, lead), lapp, lead)
    assert {tuple(r) for r in changes.collect()} == {
        ("A1", "lapp", "initiated", "closed"), ("A2", "lapp", "Open ", "closed"), ("A5", "lapp", "initiated", "open")}


def test_a_queue_run_writes_the_queue_and_both_stores(spark, tmp_path):
    # Applications, leads and queue rows are made up for this test.
    tables, ended = str(tmp_path / "tables"), "2023-12-30 10:00:00"
    app = {"cc_queue": "initiated", "lapp_stage": "channel-app", "lapp_status": "x", "turnaround_end": ended}
    attributes(spark, {
        "new": app | {"mobile_number": "9000000001", "loan_city": "pune", "lapp_date": "2023-12-30"},
        "done": {"cc_queue": "open", "lapp_stage": "cpv", "mobile_number": "9000000002"},
        "queued": app | {"mobile_number": "9000000003"}}).write.parquet(f"{tables}/lapp_meta.parquet")
    attributes(spark, {"lead": {"cc_queue": "initiated", "lead_stage": "lead", "mobile_number": "9000000004", "turnaround_end": ended}},
               "lead").write.parquet(f"{tables}/lead_meta.parquet")
    names = SCHEMAS["callcenter_queue"].fieldNames()
    old = {"agency": "A", "stage": "open", "status": "s", "object_date": date(2023, 12, 1), "object_type": "lapp",
           "email_count": 0, "sms_count": 0, "calling_count": 3}
    rows = [old | {"object_id": "done", "mobile_number": "9000000002"}, old | {"object_id": "queued", "mobile_number": "9000000003"}]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["callcenter_queue"]).write.parquet(
        f"{tables}/callcenter_queue.parquet")
    spark.createDataFrame([("new", "B"), ("lead", "C")], SCHEMAS["call_center_agencies"]).write.parquet(
        f"{tables}/call_center_agencies.parquet")
    folders = [str(tmp_path / name) for name in ("queue", "lapp", "lead")]
    call_queue.publish_queue_run(spark, tables, *folders)
    queue, lapp, lead = (sinks.read_latest(spark, folder) for folder in folders)
    assert {(r.object_id, r.object_type, r.agency, r.stage, r.reason, r.loan_city, r.calling_count) for r in queue.collect()} == {
        ("new", "lapp", "B", "open", None, "pune", 0), ("lead", "lead", "C", "open", None, None, 0),
        ("done", "lapp", "A", "closed", "Application moved ahead", None, 3), ("queued", "lapp", "A", "open", None, None, 3)}
    for kind, store, expected in (("lapp", lapp, {("new", "open"), ("done", "closed")}), ("lead", lead, {("lead", "open")})):
        added = store.exceptAll(read_table(spark, tables, f"{kind}_meta"))
        assert {(r.object_id, r.meta_value) for r in added.collect()} == expected
        assert read_table(spark, tables, f"{kind}_meta").exceptAll(store).isEmpty()


def test_personal_details_outlive_their_attributes(spark, tmp_path):
    # Personal details made up for this test.
    def row(key, value):
        return {"coll_id": "lapp", "coll_type": "t", "meta_key": key, "meta_value": value}

    kept = [row("full_name", "Old"), row("pan_card", "P1"), row("home_city", "Pune"), row("fathers_name", "F"), row("home_zipcode", "411001"),
            row("full_name", "A name")]
    docs = {"A1": json.dumps(kept), "A2": json.dumps(kept), "A3": "[]", "A4": "[cut"}
    held = spark.createDataFrame([(name, "lapp", None, STAMP, None, doc, 1, 1) for name, doc in docs.items()], SCHEMAS["object_archive"])
    meta = attributes(spark, {
        "A1": {"lapp_id": "A1", "full_name": None, "pan_card": " ", "mobile_number": "9" * 20, "home_zipcode": "560001"},
        "A2": {"lapp_id": "A2", "is_archived": "Yes ", "full_name": "ignored"},
        "A5": {"lapp_id": "A5", "ip": "::1", "aadhar_uid": ""}, "A6": {"full_name": "no application id"}})
    table = str(tmp_path / "personal")
    names = ("full_name", "pan_card", "home_city", "fathers_name", "home_zipcode", "mobile_number", "ip", "aadhar_uid")
    expected = {"A1": ("", "P1", "Pune", None, 560001, "9" * 15, None, None), "A2": ("Old", "P1", "Pune", "F", 411001, None, None, None),
                "A3": (None,) * 8, "A5": (None, None, None, None, None, None, "::1", None)}
    for _ in range(2):  # a second refresh changes nothing
        datasets.publish_personal(spark, table, meta, held)
        assert {r.lapp_id: tuple(r[n] for n in names) for r in sinks.read_latest(spark, table).collect()} == expected
    (value,) = datasets.personal_table(meta.filter("object_id = 'A1'")).collect()
    assert (value.full_name, value.pan_card, value.mobile_number, value.home_zipcode) == ("", None, "9" * 15, 560001)


def test_a_trailing_line_break_makes_a_mobile_invalid(spark):
    rows = spark.createDataFrame([("9000000001",), ("9000000001\n",)], "m string").select(mobile_validity("m").alias("v"))
    assert [r.v for r in rows.collect()] == ["valid", "invalid"]


def test_numbers_after_blanks_count_as_none(spark):
    cur = latest_attributes(attributes(spark, {"A": {"lapp_id": "A", "fixed_income": "       5000", "cibil_score": "   700"}}))
    (row,) = clean_attributes(cur).collect()
    assert (row.fixed_income, row.cibil_score) == (0, 0)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_numbers_have_no_gaps(spark, parts):
    rows = dense_number(spark.range(50).repartition(parts, "id"))
    assert sorted(r.n for r in rows.collect()) == list(range(1, 51))


def test_observation_columns():
    assert len(OBSERVATION_COLUMNS) == len(set(OBSERVATION_COLUMNS)) == 122


def test_work_folder_without_a_setting():
    class Context:
        def __init__(self, master):
            self.master, self.folder = master, None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, folder):
            self.folder = folder

    class Session:
        conf: dict = {}

        def __init__(self, master):
            self.sparkContext = Context(master)

    local = Session("local[2]")
    assert work_dir(local) == work_dir(local) == local.sparkContext.folder
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(Session("spark://host:7077"))


def test_restoring_documents_as_written(spark):
    # Documents made up for this test, some of them broken on purpose.
    row = '{"coll_id":"lapp","coll_type":"t","meta_key":"k","meta_value":%s}'
    docs = {"number": f"[{row % '1.50'}]", "escape": f"[{row % json.dumps(' Ānanda\n')}]", "null": f"[{row % 'null'}]",
            "missing": '[{"meta_key":"k"}]', "twice": f"[{row % '2'},{row % '2'}]", "none": None, "empty": "[]",
            "cut": f"[{row % '1'},{row % '2'}"[:-5], "after": f"[{row % '1'}] x", "object": row % "1", "mixed": f"[{row % '1'},7]",
            "blank": ""}
    table = spark.createDataFrame([(name, "lapp", None, STAMP, None, doc, 1, 1) for name, doc in docs.items()],
                                  SCHEMAS["object_archive"])
    read = archive.read_documents(table)
    restored = sorted((r.object_id, r.coll_id, r.meta_value) for r in archive.restored_attributes(read).collect())
    assert restored == [("escape", "lapp", " Ānanda\n"), ("missing", None, None), ("null", "lapp", None),
                        ("number", "lapp", "1.50"), ("twice", "lapp", "2"), ("twice", "lapp", "2")]
    assert {r.object_id for r in archive.unreadable_documents(read).collect()} == {"cut", "after", "object", "mixed", "blank"}


def test_a_retention_run_keeps_every_removed_row_and_settles(spark, sf001, tmp_path):
    meta, log, held = (read_table(spark, sf001, name) for name in ("lapp_meta", "process_turnaround", "object_archive"))
    folders = [str(tmp_path / name) for name in ("archive", "store", "table", "personal")]
    ids = meta.select(F.col("object_id").alias("lapp_id")).distinct()
    sinks.write_version(ids.withColumn("is_archived", F.lit("no")), folders[2], 0)
    sinks.write_version(ids, folders[3], 0)
    archive.publish_retention(spark, sf001, *folders)
    entries, store, table, personal = (sinks.read_latest(spark, folder) for folder in folders)
    new = entries.join(held, "object_id", "left_anti")
    assert held.exceptAll(entries).isEmpty() and entries.count() == held.count() + new.count()
    columns = ["object_id", "coll_id", "coll_type", "meta_key", "meta_value"]
    packed, purged = new.filter("is_meta = 1"), new.filter("is_meta = 0")
    assert not packed.isEmpty() and not purged.isEmpty()
    removed = meta.join(packed, "object_id", "left_semi").select(columns).exceptAll(store.select(columns))
    assert removed.subtract(archive.restored_attributes(archive.read_documents(packed)).select(columns)).isEmpty()
    assert {r.lapp_id for r in table.filter("is_archived = 'yes'").collect()} == {r.object_id for r in packed.collect()}
    assert store.join(purged, "object_id", "left_semi").isEmpty()
    for left in (table, personal):
        assert left.join(purged, left.lapp_id == purged.object_id, "left_semi").isEmpty()
    assert archive.retention_choice(store, log, entries).isEmpty()


def test_attributes_written_between_retention_runs_survive(spark, tmp_path):
    # A stale application made up for this test; only its attribute rows change between the runs.
    tables, folders = str(tmp_path / "tables"), [str(tmp_path / name) for name in ("archive", "store", "table", "personal")]
    values = {"lapp_id": "A1", "lapp_stage": "rejected", "lapp_date": "2020-01-01"}
    log = [(1, "A1", None, "lapp_status_change", "rejected", "x", datetime(2020, 1, 2), None)]
    spark.createDataFrame(log, SCHEMAS["process_turnaround"]).write.parquet(f"{tables}/process_turnaround.parquet")
    spark.createDataFrame([], SCHEMAS["object_archive"]).write.parquet(f"{tables}/object_archive.parquet")
    for folder in folders[2:]:
        sinks.write_version(spark.createDataFrame([("A1", "no")], "lapp_id string, is_archived string"), folder, 0)
    for late in ({}, {"city": "X"}):
        attributes(spark, {"A1": values | late}).write.mode("overwrite").parquet(f"{tables}/lapp_meta.parquet")
        archive.publish_retention(spark, tables, *folders)
    entries, store = (sinks.read_latest(spark, folder) for folder in folders[:2])
    assert entries.count() == 1 and "city" not in entries.first().meta
    assert store.filter("meta_key = 'city'").count() == 1


def test_appending_writes_only_new_rows(spark, tmp_path):
    table = str(tmp_path)
    rows = spark.createDataFrame([("a", 2, "y"), ("a", 1, "z"), ("b", None, "x")], "k string, n int, v string")
    assert sinks.append_missing(spark, table, rows, ["k"], ["n"]) == 0
    before = set((tmp_path / "version=0").iterdir())
    sinks.append_missing(spark, table, spark.createDataFrame([("b", 0, "new"), ("c", 3, "w")], rows.schema), ["k"])
    sinks.append_missing(spark, table, rows, ["k"])
    assert before <= set((tmp_path / "version=0").iterdir())
    assert {tuple(r) for r in sinks.read_latest(spark, table).collect()} == {("a", 1, "z"), ("b", None, "x"), ("c", 3, "w")}


def test_pruned_revisions_are_in_the_backup(spark, sf001, tmp_path):
    posts = read_table(spark, sf001, "wp_posts")
    revisions.publish_pruning(spark, str(tmp_path / "posts"), str(tmp_path / "backup"), posts)
    kept, backup = (sinks.read_latest(spark, str(tmp_path / name)) for name in ("posts", "backup"))
    assert not backup.isEmpty() and posts.exceptAll(kept.unionByName(backup)).isEmpty()
    assert kept.join(backup, "id", "left_semi").isEmpty()


def test_swept_orphans_leave_the_tables(spark, tmp_path):
    store = attributes(spark, {"orphan": {"city": "X"}, "live": {"lapp_id": "live", "city": "X"}})
    folders = [str(tmp_path / name) for name in ("table", "personal")]
    for folder in folders:
        sinks.write_version(spark.createDataFrame([("orphan",), ("live",)], "lapp_id string"), folder, 0)
    archive.publish_sweep(spark, folders, store)
    assert [r.lapp_id for folder in folders for r in sinks.read_latest(spark, folder).collect()] == ["live", "live"]


def test_missing_attributes_leave_stored_values(spark):
    # Applications and their stored rows are made up for this test.
    meta = attributes(spark, {
        "A1": {"lapp_id": "A1", "lapp_stage": "rejected", "lapp_status_label": "Low score", "gender": None, "rcode": " r1"},
        "A2": {"lapp_id": "A2", "lapp_stage": "cpv", "lapp_status_label": "Passing", "lead_id": "", "auto_approval": "no"},
        "A3": {"lapp_id": "A3", "is_archived": "yes", "gender": "new"},
        "A4": {"lapp_id": "A4", "is_archived": "yes"},
        "A5": {"gender": "no application id"}})
    fields = SCHEMAS["all_apps_dataset"].fieldNames()
    old = {"gender": "old", "lead_id": "L9", "relationship_manager": "M", "rejected_reason": "Old", "current_status": "s",
           "auto_approval": 1, "bv_vendor": "V", "is_archived": "no"}
    stored = spark.createDataFrame([tuple((old | {"lapp_id": name}).get(f) for f in fields) for name in ("A1", "A2", "A3", "A9")],
                                   SCHEMAS["all_apps_dataset"])
    others = [spark.createDataFrame([], SCHEMAS[name]) for name in datasets.OTHER_TABLES[:-1]]
    rows = {r.lapp_id: r.asDict() for r in datasets.application_table(meta, *others, stored).collect()}
    assert sorted(rows) == ["A1", "A2", "A3", "A9"]
    names = ("gender", "lead_id", "relationship_manager", "rejected_reason", "current_status", "auto_approval", "bv_vendor")
    assert [rows["A1"][n] for n in names] == ["", "L9", None, "Low score", "", 1, "V"]
    assert [rows["A2"][n] for n in names] == ["old", "L9", None, "Old", "", 0, "V"]
    assert rows["A1"]["referral_code"] == " r1" and rows["A1"]["dataset_timestamp"] == STAMP
    for name in ("A3", "A9"):
        assert [rows[name][n] for n in names] == [old[n] for n in names]


def test_each_post_change_is_logged_once(spark, tmp_path):
    # Changes made up for this test: one arrives twice, one has no editor.
    at = datetime(2023, 5, 1, 9, 31)
    rows = [(1, "insert", 5, "a", "A", "7", at), (1, "insert", 5, "a", "A", "7", at), (2, "delete", 5, "a", None, "8", at.replace(minute=30)),
            (3, "update", 6, "b", "B", None, at)]
    spark.createDataFrame(rows, SCHEMAS["wp_post_changes"]).write.parquet(f"{tmp_path}/tables/wp_post_changes.parquet")
    log = log_post_changes(spark, f"{tmp_path}/tables", f"{tmp_path}/run")
    assert sorted((r.change_id, r.stamp, r.change, r.last_edited) for r in log.collect()) == [
        (1, "202305010930", "insert", 7), (2, "202305010900", "delete", 8)]


def test_squads_by_type_scheme_and_city(spark):
    apps = spark.createDataFrame([("A1", "topup-uncalled", "pune", "S1"), ("A2", "fresh", "pune", "S1"), ("A3", "fresh", "Pune", "S2"),
                                  ("A4", None, "agra", None)], "lapp_id string, app_type string, loan_city string, scheme_id string")
    schemes = spark.createDataFrame([("S1", "scheme", "t", "squad", "dealer"), ("S2", "scheme", "t", "squad", "digital")], SCHEMAS["loan_scheme"])
    cities = spark.createDataFrame([("pune", "west")], "slug string, squad string")
    assert {r.lapp_id: r.squad for r in squads(apps, schemes, cities).collect()} == {"A1": "topup", "A2": "dealer", "A3": "west", "A4": ""}
