"""Origination, outreach and retention rules on hand-built rows (all values made up for the tests)."""

import random
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendlake.plans.cms.revisions import revisions_to_move
from lendlake.plans.origination import attributes, process
from lendlake.plans.outreach import call_queue
from lendlake.sources.tables import SCHEMAS
from lendlake.streaming.post_changes import half_hour_stamp

T0 = datetime(2023, 5, 1, 8, 0, 0)


def eav(spark, rows, table="lapp_meta"):
    full = [(o, c, c, k, v, "tester", s or T0) for o, c, k, v, *rest in rows for s in [rest[0] if rest else None]]
    return spark.createDataFrame(full, SCHEMAS[table])


def test_stage_turnaround_reentry(spark):
    def row(i, stage, hour):
        return (i, "A1", f"P{i}", "lapp_status_change", stage, f"s{i}", datetime(2023, 1, 2, hour), "u")
    log = spark.createDataFrame([row(1, "credit-appraisal", 9), row(2, "credit-decision", 10),
                                 row(3, "credit-appraisal", 11), row(4, "cpv", 12), row(4, "cpv", 12)],
                                SCHEMAS["process_turnaround"])
    out = {r["process_name"]: r for r in process.stage_turnaround(log).collect()}
    assert (out["Appraisal"]["initiated_dt"].hour, out["Appraisal"]["completion_dt"].hour) == (9, 12)
    assert (out["Decisioning"]["initiated_dt"].hour, out["Decisioning"]["completion_dt"].hour) == (10, 11)
    assert out["Ops"]["completed"] == 0 and out["Ops"]["completion_dt"] is None
    assert out["Appraisal"]["process_id"] == "P1"


def test_guards(spark):
    rows = [("A1", "lapp", "lapp_id", "A1"), ("A1", "lapp", "req_tenure", "240"),
            ("A1", "lapp", "fixed_income", "1234567"), ("A1", "lapp", "home_zipcode", "4110011"),
            ("A2", "lapp", "lapp_id", "A2"), ("A2", "lapp", "req_tenure", "12 months"),
            ("A2", "lapp", "cibil_score", "7501"), ("A2", "lapp", "home_zipcode", "411001"),
            ("A2", "lapp", "req_amount", "1,50,000"), ("A2", "lapp", "dob", "1990-06-15")]
    out = {r["lapp_id"]: r for r in attributes.clean_attributes(attributes.current_values(eav(spark, rows))).collect()}
    assert out["A1"]["requested_tenure"] == 0 and out["A2"]["requested_tenure"] == 12
    assert out["A1"]["fixed_income"] == 123456 and out["A1"]["home_zipcode"] == 0
    assert out["A2"]["cibil_score"] == 750 and out["A2"]["home_zipcode"] == 411001
    assert out["A2"]["req_amount"] == 1 and out["A2"]["age"] == 33
    assert out["A1"]["age"] is None and out["A1"]["crif_score"] is None


def test_mobile_validity(spark):
    values = ["9000000001", "+919000000001", "09000000001", "919000000001", "5000000001", None, " 9000000001"]
    df = spark.createDataFrame([(v,) for v in values], "m string")
    from lendlake.functions.text import mobile_validity
    got = [r[0] for r in df.select(mobile_validity("m")).collect()]
    assert got == ["valid", "valid", "valid", "invalid", "invalid", "invalid", "invalid"]


def test_latest_value_wins(spark):
    rows = [("A1", "lapp", "lapp_stage", "old", datetime(2023, 1, 1)),
            ("A1", "lapp", "lapp_stage", "new", datetime(2023, 2, 1)),
            ("A1", "lapp", "lapp_status", "b", datetime(2023, 2, 1)),
            ("A1", "lapp", "lapp_status", "a", datetime(2023, 2, 1))]
    cur = {r["meta_key"]: r["meta_value"] for r in attributes.current_values(eav(spark, rows)).collect()}
    assert cur == {"lapp_stage": "new", "lapp_status": "b"}


def queue_rows(spark, rows):
    cols = [f.name for f in SCHEMAS["callcenter_queue"].fields]
    full = []
    for r in rows:
        d = dict(zip(cols, [None] * len(cols)))
        d.update(r)
        full.append(tuple(d[c] if d[c] is not None or c not in ("email_count", "sms_count", "calling_count")
                          else 0 for c in cols))
    return spark.createDataFrame(full, SCHEMAS["callcenter_queue"])


@pytest.mark.parametrize("open_rows,expect", [(0, "queued"), (1, "untouched"), (2, "discarded")])
def test_queue_duplicates(spark, open_rows, expect):
    lead_rows = [("L1", "lead", k, v, datetime(2023, 12, 20)) for k, v in (
        ("lead_id", "L1"), ("cc_queue", "initiated"), ("lead_stage", "lead"), ("mobile_number", "9000000009"),
        ("turnaround_end", "2023-12-20 10:00:00"), ("lead_date", "2023-12-20"))]
    leads = attributes.current_values(eav(spark, lead_rows, "lead_meta"), "lead")
    apps = attributes.current_values(eav(spark, [("A9", "lapp", "lapp_id", "A9")]), "lapp")
    q = queue_rows(spark, [{"object_id": f"X{i}", "object_type": "lapp", "mobile_number": "9000000009",
                            "agency": "ag", "stage": "open", "status": "s"} for i in range(open_rows)]
                   + [{"object_id": "Z", "object_type": "lapp", "mobile_number": "9999999999", "agency": "ag",
                       "stage": "closed", "status": "s"}])
    agencies = spark.createDataFrame([("L1", "agency-b"), ("L1", "agency-a")], SCHEMAS["call_center_agencies"])
    cands = call_queue.suppress_in_progress(call_queue.lead_candidates(leads, apps, q, agencies), apps)
    dups = call_queue.duplicate_resolution(cands, q).collect()
    new = call_queue.enqueue(cands, apps, leads).collect()
    assert cands.first()["agency"] == "agency-a"
    if expect == "queued":
        assert len(new) == 1 and not dups and new[0]["stage"] == "open"
    elif expect == "untouched":
        assert not new and not dups
    else:
        assert not new and [(d["status"], d["reason"], d["action"]) for d in dups] == [
            ("Discarded", "Duplicate Entry", "insert")]


def test_half_hour_stamp(spark):
    df = spark.createDataFrame([(datetime(2023, 5, 1, 10, 30, 59),), (datetime(2023, 5, 1, 10, 31, 0),)],
                               "changed_at timestamp_ntz")
    assert [r[0] for r in df.select(half_hour_stamp()).collect()] == ["202305011000", "202305011030"]


def _posts(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["wp_posts"])


def test_revisions_keep_three(spark):
    rows = [(i, 100, "revision", datetime(2023, 6, 1, 14, i), f"r{i}", "t") for i in range(1, 6)]
    moved = sorted(r["id"] for r in revisions_to_move(_posts(spark, rows)).collect())
    assert moved == [1, 2]


def brute_force_prune(pdf: pd.DataFrame, cutoff: datetime) -> list[int]:
    remaining = pdf.copy()
    moved = []
    old = pdf[(pdf.post_type == "revision") & (pdf.post_date < cutoff)].sort_values("id")
    for _, r in old.iterrows():
        midnight = r.post_date.normalize()
        n = ((remaining.post_parent == r.post_parent) & (remaining.post_date > midnight)).sum()
        if n > 3:
            moved.append(int(r.id))
            remaining = remaining[remaining.id != r.id]
    return sorted(moved)


def test_revisions_match_brute_force(spark, sf001):
    posts = spark.read.schema(SCHEMAS["wp_posts"]).parquet(f"{sf001}/wp_posts.parquet")
    pdf = posts.toPandas()
    want = brute_force_prune(pdf, datetime(2023, 12, 1))
    got = sorted(r["id"] for r in revisions_to_move(posts).collect())
    assert got == want and len(got) > 0


@pytest.mark.parametrize("disorder", [0, 2, 40])
def test_revisions_in_any_order_match_brute_force(spark, disorder):
    # Parents with a few days of revisions made up for this test, some at midnight; ids stray from the order of dates.
    pick = random.Random(disorder)
    rows = []
    for parent in range(1, 81):
        times = sorted(datetime(2023, 11, pick.randint(27, 30), pick.choice([0, 0, 9, 15])) for _ in range(pick.randint(1, 14)))
        times += [datetime(2023, 12, 5, 9)] * pick.randint(0, 2)
        places = sorted(range(len(times)), key=lambda k: k + pick.uniform(0, disorder))
        rows += [(1000 * parent + place, parent, pick.choice(["revision"] * 9 + ["attachment"]), at, "r", None)
                 for place, at in zip(places, times)]
    posts = _posts(spark, rows + [(1, None, "revision", datetime(2023, 6, 1), "r", None), (2, 1, "revision", None, "r", None)])
    want = brute_force_prune(posts.toPandas(), datetime(2023, 12, 1))
    assert sorted(r["id"] for r in revisions_to_move(posts).collect()) == want and len(want) > 80
    assert revisions_to_move(posts.limit(0)).count() == 0


def test_plain_fields_defaults(spark):
    rows = [("A1", "lapp", "lapp_id", "A1"), ("A1", "lapp", "lapp_stage", " Rejected "),
            ("A1", "lapp", "lapp_status_label", "low score"), ("A1", "lapp", "lead_id", "  ")]
    r = attributes.plain_fields(attributes.current_values(eav(spark, rows), "lapp")).first()
    assert (r["current_status"], r["is_archived"], r["lan_id"], r["lead_id"]) == ("", "no", "", None)
    assert r["rejected_reason"] == "low score"
    assert r["mobile_number"] is None


def test_date_keys_and_lookback(spark):
    from lendlake.functions.dates import shift_date_key, within_lookback

    df = spark.createDataFrame([("20231231", datetime(2023, 12, 2, 0, 0)), ("TBD", datetime(2023, 12, 1, 23, 0))],
                               "k string, t timestamp_ntz")
    rows = df.select(shift_date_key(F.col("k"), 1).alias("k"),
                     within_lookback(F.col("t"), 30, datetime(2024, 1, 1)).alias("recent")).collect()
    assert [(r["k"], r["recent"]) for r in rows] == [("20240101", True), (None, False)]


def test_archive_document_round_trips(spark, sf001):
    from lendlake.plans.retention import archive
    from lendlake.sources.tables import read_table

    rows = archive.archive_rejected_applications(spark, sf001)
    parsed = rows.select("lapp_id", F.explode(F.from_json(
        "lapp_meta", "array<struct<coll_id:string,coll_type:string,meta_key:string,meta_value:string>>")).alias("r")) \
        .select(F.col("lapp_id").alias("object_id"), "r.*")
    meta = read_table(spark, sf001, "lapp_meta").join(rows.select(F.col("lapp_id").alias("object_id")), "object_id",
                                                      "left_semi")
    want = meta.select("object_id", "coll_id", "coll_type", "meta_key", "meta_value").distinct()
    assert rows.count() > 0
    assert parsed.subtract(want).count() == 0 and want.subtract(parsed).count() == 0


def test_squad_routing(spark):
    apps = spark.createDataFrame([("A1", "appraisal-topup", "pune", "S1"), ("A2", "lead", "pune", "S1"),
                                  ("A3", "lead", "pune", "S2"), ("A4", "lead", "goa", "S3")],
                                 "lapp_id string, app_type string, loan_city string, scheme_id string")
    schemes = spark.createDataFrame([("S1", "scheme", "scheme", "squad", "alpha"),
                                     ("S2", "scheme", "scheme", "squad", "digital")], SCHEMAS["loan_scheme"])
    cities = spark.createDataFrame([("pune", "west")], "slug string, squad string")
    got = {r["lapp_id"]: r["squad"] for r in attributes.squads(apps, schemes, cities).collect()}
    assert got == {"A1": "topup", "A2": "alpha", "A3": "west", "A4": ""}


def test_loan_terms_layouts(spark, sf001):
    from lendlake.plans.loans import terms

    rows = terms.loan_terms(spark, sf001).collect()
    assert rows and len({r["sublan_id"] for r in rows}) == len(rows)
    for r in rows:
        if r["product_or_scheme"] == "product":
            assert r["loan_id"] == r["sublan_id"] and r["product_category"] is None
        else:
            assert r["loan_id"] == r["lan_id"] and r["loan_end_date"] is None
