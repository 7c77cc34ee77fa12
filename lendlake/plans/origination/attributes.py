"""Application attributes: current values, the wide plain and typed fields, contact checks.

Applications live in a key/value store with history (``lapp_meta``). Every job resolves each
key to its current value once (newest stamp, then greatest value) and pivots the keys it
needs with a single ``groupBy(object_id)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import APP_AS_OF
from lendlake.functions.text import (
    INTEGER_PREFIX, NUMERIC_PREFIX, blank_to_null, cut, is_blank, last_ten_digits, mobile_validity, norm,
)
from lendlake.operators.eav import latest_attributes, pivot_values
from lendlake.sources.tables import read_table


def current_values(eav: DataFrame, coll_id: str | None = None) -> DataFrame:
    """Current value per (object, collection, type, key), optionally of one collection."""
    cur = latest_attributes(eav)
    return cur.filter(F.col("coll_id") == coll_id) if coll_id else cur


def fields(cur: DataFrame, keys: list[str], objects: DataFrame | None = None) -> DataFrame:
    """Pivot current values of ``keys`` into columns, one row per object."""
    wide = pivot_values(cur, {k: F.col("meta_key") == k for k in keys})
    if objects is not None:
        wide = objects.join(wide, "object_id", "left")
    return wide


def applications(cur: DataFrame) -> DataFrame:
    """Objects of the application store that carry a ``lapp_id`` key."""
    return cur.filter(F.col("meta_key") == "lapp_id").select("object_id").distinct()


PLAIN_KEYS = ["lapp_stage", "lapp_status", "is_archived", "channel_code", "loan_city", "mobile_number",
              "personal_email", "full_name", "lead_id", "relationship_manager", "lan_id", "customer_id",
              "lapp_status_label"]


def plain_fields(cur: DataFrame) -> DataFrame:
    """Stage, status, archive flag, contact, channel and linked ids per application."""
    w = fields(cur, PLAIN_KEYS, applications(cur))
    stage = cut("lapp_stage", 50)
    return w.select(
        F.col("object_id").alias("lapp_id"),
        stage.alias("current_stage"),
        F.coalesce("lapp_status", F.lit("")).alias("current_status"),
        F.coalesce("is_archived", F.lit("no")).alias("is_archived"),
        cut("channel_code", 50).alias("channel_code"),
        "loan_city",
        cut("mobile_number", 15).alias("mobile_number"),
        "personal_email", "full_name",
        blank_to_null(cut("lead_id", 100)).alias("lead_id"),
        blank_to_null("relationship_manager").alias("relationship_manager"),
        F.coalesce(cut("lan_id", 50), F.lit("")).alias("lan_id"),
        cut("customer_id", 50).alias("customer_id"),
        F.when(norm(stage) == "rejected", cut("lapp_status_label", 100)).alias("rejected_reason"),
    )


def _prefix(c: Column, pattern: str = NUMERIC_PREFIX) -> Column:
    """Leading number (per ``pattern``) of non-blank text, '0' when it has none; NULL if blank."""
    extracted = F.regexp_extract(c, pattern, 1)
    return F.when(is_blank(c), F.lit(None)).when(extracted == "", F.lit("0")).otherwise(extracted)


def _int_below(c: Column, limit: int) -> Column:
    num = _prefix(c, INTEGER_PREFIX).try_cast("decimal(38,0)")
    return F.when(num.isNull(), F.lit(None)).when(num < limit, num.cast("int")).otherwise(F.lit(0))


CLEAN_KEYS = ["req_amount", "req_tenure", "dob", "fixed_income", "cibil_score", "crif_score", "home_zipcode",
              "office_zipcode", "read_bank_statement", "auto_approval", "auto_rejection_rule"]


def zipcode(c: str) -> Column:
    return F.when(is_blank(c), F.lit(None)).when(F.char_length(c) <= 6, _int_below(F.col(c), 10 ** 9)).otherwise(F.lit(0))


def typed_fields(w: DataFrame, *others: str | Column, as_of: datetime = APP_AS_OF) -> DataFrame:
    """Typed, range-guarded fields from a pivot that has ``CLEAN_KEYS``, after the ``others``."""
    dob = F.try_to_date(F.trim("dob"), "yyyy-MM-dd")
    age = F.expr(f"timestampdiff(YEAR, __dob, TIMESTAMP'{as_of:%Y-%m-%d %H:%M:%S}')")
    return w.withColumn("__dob", dob).select(
        F.col("object_id").alias("lapp_id"), *others,
        _prefix(F.col("req_amount")).try_cast("decimal(38,10)").try_cast("decimal(11,0)").alias("req_amount"),
        _int_below(F.col("req_tenure"), 240).alias("requested_tenure"),
        F.when(F.col("__dob").isNull(), F.lit(None))
        .when(age.between(21, 99), age.cast("int")).otherwise(F.lit(0)).alias("age"),
        F.when(is_blank("fixed_income"), F.lit(None)).otherwise(
            F.coalesce(_prefix(cut("fixed_income", 6)), F.lit("0")).try_cast("decimal(38,10)").try_cast("decimal(8,0)")).alias("fixed_income"),
        F.when(is_blank("cibil_score"), F.lit(None)).otherwise(
            F.coalesce(_int_below(cut("cibil_score", 3), 999), F.lit(0))).alias("cibil_score"),
        _int_below(F.col("crif_score"), 999).alias("crif_score"),
        zipcode("home_zipcode").alias("home_zipcode"),
        zipcode("office_zipcode").alias("office_zipcode"),
        F.when(norm("read_bank_statement") == "full", 1).otherwise(0).alias("bank_statement_read"),
        F.when(norm("auto_approval") == "yes", 1).otherwise(0).alias("auto_approval"),
        F.when(is_blank("auto_rejection_rule"), 0).otherwise(1).alias("auto_reject"),
    )


def clean_attributes(cur: DataFrame, as_of: datetime = APP_AS_OF) -> DataFrame:
    """Typed, range-guarded application fields."""
    return typed_fields(fields(cur, CLEAN_KEYS, applications(cur)), as_of=as_of)


def contacts(lapp_cur: DataFrame, lead_cur: DataFrame) -> DataFrame:
    """Current mobile number of every application and lead, with its validity for calling."""
    def one(cur: DataFrame, kind: str) -> DataFrame:
        return cur.filter(F.col("meta_key") == "mobile_number").groupBy("object_id").agg(
            F.max("meta_value").alias("mobile_number")).select(
            "object_id", F.lit(kind).alias("object_type"), "mobile_number",
            mobile_validity("mobile_number").alias("validity"))
    return one(lapp_cur, "lapp").unionByName(one(lead_cur, "lead"))


def channel_mobiles(lapp_cur: DataFrame, lead_cur: DataFrame) -> DataFrame:
    """Valid ten-digit mobiles of applications and leads with their channel."""
    c = contacts(lapp_cur, lead_cur).filter(F.col("validity") == "valid")
    chans = lapp_cur.filter(F.col("meta_key") == "channel_code").select(
        "object_id", F.lit("lapp").alias("object_type"), F.col("meta_value").alias("channel_code")).unionByName(
        lead_cur.filter(F.col("meta_key") == "channel_code").select(
            "object_id", F.lit("lead").alias("object_type"), F.col("meta_value").alias("channel_code")))
    chans = chans.groupBy("object_id", "object_type").agg(F.max("channel_code").alias("channel_code"))
    return c.join(chans, ["object_id", "object_type"], "left").select(
        "object_id", "object_type", last_ten_digits("mobile_number").alias("mobile"),
        F.coalesce(norm("channel_code"), F.lit("")).alias("channel"))


# --------------------------------------------------------------------------------------------
# Query entry points.

def _lapp_cur(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_values(read_table(spark, tables_dir, "lapp_meta"), "lapp")


def _lead_cur(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_values(read_table(spark, tables_dir, "lead_meta"), "lead")


def application_attributes_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current value per application object and key: newest stamp, then greatest value."""
    cur = latest_attributes(read_table(spark, tables_dir, "lapp_meta"))
    return cur.select("object_id", "coll_id", "coll_type", "meta_key", "meta_value", "stamp", "updated_by")


def application_plain_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per application with stage, status, contact, channel and linked ids."""
    return plain_fields(_lapp_cur(spark, tables_dir))


def application_clean_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and range-guarded application fields."""
    return clean_attributes(_lapp_cur(spark, tables_dir))


def contact_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity for calling of each application's and lead's current mobile number."""
    return contacts(_lapp_cur(spark, tables_dir), _lead_cur(spark, tables_dir))


def channel_distinct_mobiles_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct valid mobiles per acquisition channel (HyperLogLog++, 1% standard error)."""
    m = channel_mobiles(_lapp_cur(spark, tables_dir), _lead_cur(spark, tables_dir))
    return m.groupBy("channel").agg(F.approx_count_distinct("mobile", 0.01).alias("distinct_mobiles"),
                                    F.count("*").alias("rows"))


def shared_mobile_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid mobile numbers held by two or more applications."""
    cur = _lapp_cur(spark, tables_dir)
    w = fields(cur, ["mobile_number", "lapp_stage"], applications(cur))
    w = w.filter(mobile_validity("mobile_number") == "valid").withColumn(
        "mobile", last_ten_digits("mobile_number"))
    g = w.groupBy("mobile").agg(
        F.count_distinct("object_id").alias("applications"),
        F.min("object_id").alias("first_application_id"), F.max("object_id").alias("last_application_id"),
        F.array_sort(F.collect_set("lapp_stage")).alias("stages"))
    return g.filter(F.col("applications") >= 2)


def application_change_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reseed: applications never archived, marked changed."""
    meta = read_table(spark, tables_dir, "lapp_meta")
    apps = meta.filter((F.col("coll_id") == "lapp") & (F.col("meta_key") == "lapp_id")).select("object_id")
    archived = meta.filter(F.col("meta_key") == "is_archived").select("object_id")
    return apps.join(archived, "object_id", "left_anti").distinct().select(
        "object_id", F.lit("changed").alias("activity"), F.lit("lapp").alias("object_type"))


def squads(apps: DataFrame, schemes: DataFrame, city_squads: DataFrame | None = None) -> DataFrame:
    """Sales squad per application: top-ups, then the scheme's squad, then the city's squad.

    ``apps`` has lapp_id, app_type, loan_city, scheme_id, and ``city_squads`` slug and squad;
    without it the city step finds nothing. Both lookups are small configuration tables joined by key.
    """
    scheme_squad = schemes.filter((F.col("meta_key") == "squad") & (F.col("coll_id") == "scheme")).groupBy(
        "object_id").agg(F.max("meta_value").alias("scheme_squad"))
    t = apps.join(scheme_squad.withColumnRenamed("object_id", "scheme_id"), "scheme_id", "left")
    if city_squads is not None:
        t = t.withColumn("_city", norm("loan_city")).join(
            city_squads.groupBy(norm("slug").alias("_city")).agg(F.max("squad").alias("city_squad")), "_city", "left")
    else:
        t = t.withColumn("city_squad", F.lit(None).cast("string"))
    topup = F.col("app_type").isin("appraisal-topup", "topup-uncalled")
    by_scheme = ~is_blank("scheme_squad") & (norm("scheme_squad") != "digital")
    squad = (F.when(topup, "topup").when(by_scheme, F.col("scheme_squad"))
             .otherwise(F.coalesce("city_squad", F.lit(""))))
    return t.select("lapp_id", "app_type", "scheme_id", "loan_city", squad.alias("squad"))


def squad_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each application to a sales squad by its type, its scheme and its city."""
    cur = _lapp_cur(spark, tables_dir)
    routing = read_table(spark, tables_dir, "squad_routing")
    types = routing.filter("coll_id = 'lapp' AND meta_key = 'type'").groupBy("object_id").agg(
        F.max(norm("meta_value")).alias("app_type"))
    cities = routing.filter("coll_id = 'loan_city' AND meta_key = 'squad'").select(
        F.col("object_id").alias("slug"), F.col("meta_value").alias("squad"))
    w = fields(cur, ["loan_city", "req_scheme_id"], applications(cur)).join(types, "object_id", "left").select(
        F.col("object_id").alias("lapp_id"), "app_type", "loan_city", F.col("req_scheme_id").alias("scheme_id"))
    return squads(w, read_table(spark, tables_dir, "loan_scheme"), cities)


def lead_matches(lead_cur: DataFrame, lapp_cur: DataFrame) -> DataFrame:
    """Leads that became applications, by explicit reference or by a shared valid mobile.

    Matches are counted from per-key aggregates (per lead id, per mobile, per (lead id,
    mobile)), so a mobile shared by many applications never fans out into pairs.
    """
    leads = lead_cur.select("object_id").distinct()
    lead_mobile = fields(lead_cur, ["mobile_number"]).filter(mobile_validity("mobile_number") == "valid") \
        .select("object_id", last_ten_digits("mobile_number").alias("mobile"))
    apps = fields(lapp_cur, ["lead_id", "mobile_number"]).select(
        "object_id", "lead_id",
        F.when(mobile_validity("mobile_number") == "valid", last_ten_digits("mobile_number")).alias("mobile"))
    by_ref = apps.filter(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.count("*").alias("n_ref"), F.min("object_id").alias("min_ref"))
    by_mob = apps.filter(F.col("mobile").isNotNull()).groupBy("mobile").agg(
        F.count("*").alias("n_mob"), F.min("object_id").alias("min_mob"))
    both = apps.filter(F.col("lead_id").isNotNull() & F.col("mobile").isNotNull()).groupBy(
        "lead_id", "mobile").agg(F.count("*").alias("n_both"))
    t = (leads.join(lead_mobile, "object_id", "left")
         .join(by_ref.withColumnRenamed("lead_id", "object_id"), "object_id", "left")
         .join(by_mob, "mobile", "left")
         .join(both.withColumnRenamed("lead_id", "object_id"), ["object_id", "mobile"], "left"))
    n = F.coalesce("n_ref", F.lit(0)) + F.coalesce("n_mob", F.lit(0)) - F.coalesce("n_both", F.lit(0))
    return t.select(
        F.col("object_id").alias("lead_id"),
        F.when(F.col("n_ref") > 0, 1).otherwise(0).alias("by_reference"),
        F.when(F.col("n_mob") > 0, 1).otherwise(0).alias("by_mobile"),
        n.cast("long").alias("applications"),
        F.least("min_ref", "min_mob").alias("first_application_id"))


def lead_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which leads turned into applications, by reference or by a shared valid mobile."""
    return lead_matches(_lead_cur(spark, tables_dir), current_values(read_table(spark, tables_dir, "lapp_meta"), "lapp"))
