"""Static loan terms from the loan attribute stores: mandate, agreement and product or scheme.

Loans have two attribute layouts. Product loans keep a ``product_id`` under ``coll_type
'core'`` and a long ``product_json``; scheme loans keep ``scheme_id`` and terms under
``coll_type 'sublan'`` and take labels from the fixed scheme configuration. Both are pivoted
with one aggregate per store; the scheme configuration is a small, fixed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.eav import pivot_values
from lendlake.sources.tables import read_table

NACH_KEYS = ("nach_status", "nach_umrn", "nach_mandate_id", "nach_process", "nach_frequency")
TERMS_COLUMNS = ("id", "sublan_id", "account", "current_meta")
AGREEMENT_KEYS = ("agreement_process", "agreement_created_date")


def _k(key: str, coll_type: str | None = None) -> Column:
    cond = F.col("meta_key") == key
    return cond & (F.col("coll_type") == coll_type) if coll_type else cond


def mandate_terms(sublan: DataFrame, collection: DataFrame) -> DataFrame:
    """Mandate and agreement details, followed from each loan's ids into the collection store."""
    loans = sublan.filter(F.col("coll_id") == "sublan").select(F.col("object_id").alias("sublan_id")).distinct()
    core = pivot_values(
        sublan.filter(F.col("coll_type") == "core"),
        {k: _k(k) for k in ("nach_id", "nach_max_amount", "agreement_id", "ops_process_id")},
    ).withColumnRenamed("object_id", "sublan_id")
    by = ["object_id", "reference_id"]
    nach = pivot_values(collection.filter(F.col("coll_type") == "nach"), {k: _k(k) for k in NACH_KEYS}, by)
    agreement = pivot_values(collection.filter(F.col("coll_type") == "agreement"),
                             {k: _k(k) for k in AGREEMENT_KEYS}, by)
    t = loans.join(core, "sublan_id", "left").withColumn(
        "_g", F.coalesce("agreement_id", "ops_process_id"))
    t = t.join(nach.withColumnsRenamed({"object_id": "nach_id", "reference_id": "sublan_id"}),
               ["nach_id", "sublan_id"], "left")
    t = t.join(agreement.withColumnsRenamed({"object_id": "_g", "reference_id": "sublan_id"}),
               ["_g", "sublan_id"], "left")
    return t.select("sublan_id", "nach_id", *NACH_KEYS, "nach_max_amount", *AGREEMENT_KEYS)


def loan_mandate_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct-debit mandate and agreement details of each loan."""
    return mandate_terms(read_table(spark, tables_dir, "sublan"),
                         read_table(spark, tables_dir, "sublan_collection"))


def document_terms(document: str) -> Column:
    """The terms that a parsed terms document (a variant column) states; all NULL for an unreadable one."""

    def leaf(key: str, kind: str = "string") -> Column:
        text = F.trim(F.try_variant_get(document, f"$.{key}", "string"))
        return F.try_to_date(text, "yyyy-MM-dd") if kind == "date" else text.try_cast(kind)

    return F.struct(*[leaf(key, kind).alias(name) for name, key, kind in (
        ("loan_tenure", "tenure", "int"), ("interest_rate", "interest_rate", "decimal(10,2)"),
        ("next_instalment_date", "next_instalment_date", "date"),
        ("next_instalment_due_date", "next_instalment_due_date", "date"),
        ("next_instalment_amount", "next_instalment_amount", "decimal(12,2)"),
        ("instalments_left", "instalments_left", "int"), ("instalments_total", "instalments_total", "int"),
        ("instalment_end_date", "end_date", "date"))])


def _parsed_json(col: str, path: str) -> Column:
    return F.expr(f"try_variant_get(try_parse_json({col}), '$.{path}', 'string')")


def _look_up(loans: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``loans`` with the ``values`` of their ``key``.

    Each layout lacks the ids of the other. Loans without the key match nothing and are dealt out by their own
    id, or all of them would meet in one task.
    """
    return loans.withColumn("_near", F.coalesce(key, "sublan_id")).join(
        values.withColumn("_near", F.col(key)), [key, "_near"], "left").drop("_near")


def static_terms(sublan: DataFrame, schemes: DataFrame, lapp_meta: DataFrame) -> DataFrame:
    """Static terms per loan from the product layout or the scheme layout.

    A loan is a product loan if it has a core ``product_id``; otherwise a scheme loan whose
    labels come from the fixed scheme configuration.
    """
    from lendlake.functions.text import numeric_prefix
    from lendlake.plans.origination.attributes import current_values

    loans = sublan.filter(F.col("coll_id") == "sublan")

    def key(coll_type: str, k: str) -> Column:
        return (F.col("coll_type") == coll_type) & (F.col("meta_key") == k)

    spec = {
        "product_id": key("core", "product_id"), "core_lapp_id": key("core", "lapp_id"),
        "core_nbfc": key("core", "nbfc"), "core_va": key("core", "virtual_account"),
        "lan_id": key("core", "lan_id"), "loan_city_label": key("core", "loan_city_label"),
        "hypothecation": key("core", "debt_hypothecation"), "dealer_discount": key("core", "dealer_discount"),
        "ld_tenure": key("loan_details", "loan_tenure"), "ld_rate": key("loan_details", "interest_rate"),
        "ld_amount": key("loan_details", "sanction_amount"), "ld_setup": key("loan_details", "setup_date"),
        "ld_adv": key("loan_details", "advance_instalments"), "ld_end": key("loan_details", "loan_end_date"),
        "product_json": key("loan_details", "product_json"),
        "scheme_id": key("sublan", "scheme_id"), "s_lapp_id": key("sublan", "lapp_id"),
        "s_nbfc": key("sublan", "nbfc"), "s_va": key("sublan", "virtual_account"),
        "s_tenure": key("sublan", "tenure"), "s_rate": key("sublan", "interest_rate"),
        "s_amount": key("sublan", "sanction_amount"), "s_setup": key("sublan", "setup_date"),
        "s_adv": key("sublan", "advance_instalments"), "s_emi_end": key("sublan", "emi_end_date"),
        "dealer_code": key("dealer", "dealer_code"),
    }
    # The long product document is read here, so that the joins carry only the few terms taken from it.
    w = pivot_values(loans, spec).withColumnRenamed("object_id", "sublan_id").withColumns({
        name: _parsed_json("product_json", path) for name, path in (
            ("p_label", "base.label"), ("p_bureau", "bureau.account_type"), ("p_method", "instalment.instalment_method"),
            ("p_beneficiary", "disbursal.beneficiary"), ("p_dealer", "dealer.type"), ("p_end_use", "base.end_use"))
    }).drop("product_json")

    conf = schemes.groupBy("object_id").agg(*[
        F.max(F.when((F.col("coll_id") == c) & (F.col("meta_key") == k), F.col("meta_value"))).alias(n)
        for n, c, k in (("sc_label", "scheme", "scheme_label"), ("sc_bureau", "scheme", "bureau_account_type"),
                        ("sc_category", "scheme", "product_category"),
                        ("sc_method", "instalment_method", "default"),
                        ("sc_beneficiary", "disbursal_beneficiary", "default"))]).withColumnRenamed("object_id", "scheme_id")
    lan_customer = sublan.filter((F.col("coll_id") == "lan") & (F.col("meta_key") == "customer_id")).groupBy(
        F.col("object_id").alias("lan_id")).agg(F.max("meta_value").alias("lan_customer_id"))
    app = current_values(lapp_meta, "lapp")
    app_fields = pivot_values(app, {"app_customer_id": F.col("meta_key") == "customer_id",
                                    "decision_end_use": F.col("meta_key") == "decision_end_use"}).withColumnRenamed(
        "object_id", "s_lapp_id")
    t = _look_up(_look_up(w.join(conf, "scheme_id", "left"), lan_customer, "lan_id"), app_fields, "s_lapp_id")

    product = F.col("product_id").isNotNull()

    def pick(p: str, s: str) -> Column:
        return F.when(product, F.col(p)).otherwise(F.col(s))

    tenure = numeric_prefix(pick("ld_tenure", "s_tenure"), integer=True).try_cast("int")
    setup = F.try_to_date(pick("ld_setup", "s_setup"), "yyyy-MM-dd")
    by_tenure = F.add_months(setup, tenure)
    emi_end = F.try_to_date(F.regexp_replace(F.trim("s_emi_end"), r"\s+", " "), "d MMMM, yyyy")
    end_date = F.when(product, F.try_to_date("ld_end", "yyyy-MM-dd")).otherwise(F.coalesce(emi_end, by_tenure))
    adv = pick("ld_adv", "s_adv")
    return t.select(
        "sublan_id", F.when(product, F.col("sublan_id")).otherwise(F.col("lan_id")).alias("loan_id"), "lan_id",
        pick("core_lapp_id", "s_lapp_id").alias("lapp_id"),
        pick("lan_customer_id", "app_customer_id").alias("customer_id"),
        pick("core_nbfc", "s_nbfc").alias("nbfc"),
        F.when(product, "product").otherwise("scheme").alias("product_or_scheme"),
        F.when(~product, F.col("sc_category")).alias("product_category"),
        pick("product_id", "scheme_id").alias("loan_product"),
        pick("p_label", "sc_label").alias("loan_product_label"),
        pick("p_bureau", "sc_bureau").alias("bureau_account_type"),
        pick("p_method", "sc_method").alias("sublan_instalment_method"),
        pick("p_beneficiary", "sc_beneficiary").alias("disbursal_beneficiary"),
        tenure.alias("sublan_loan_tenure"),
        numeric_prefix(pick("ld_rate", "s_rate")).try_cast("decimal(10,2)").alias("sublan_loan_interest_rate"),
        numeric_prefix(pick("ld_amount", "s_amount")).try_cast("decimal(12,2)").alias("sublan_loan_amount"),
        setup.alias("sublan_setup_date"),
        F.when(F.coalesce(F.trim(adv), F.lit("")) == "", F.lit(0))
        .otherwise(numeric_prefix(adv, integer=True).try_cast("int")).alias("sublan_advance_instalments"),
        pick("p_dealer", "dealer_code").alias("sublan_dealer_code"),
        pick("core_va", "s_va").alias("sublan_virtual_account"),
        end_date.alias("sublan_loan_end_date"),
        F.date_format(end_date, "dd MMMM, yyyy").alias("sublan_loan_end_date_label"),
        F.when(product, by_tenure).alias("_end_by_tenure"),
        pick("p_end_use", "decision_end_use").alias("loan_end_use"),
        "loan_city_label", "hypothecation", "dealer_code", "dealer_discount",
    )


def lending_partner(sublan: DataFrame) -> DataFrame:
    """``sublan_id, nbfc``: the partner that carries each loan, from the layout its terms are stored in."""
    loans = pivot_values(sublan.filter(F.col("coll_id") == "sublan"), {
        "product_id": _k("product_id", "core"), "core_nbfc": _k("nbfc", "core"), "scheme_nbfc": _k("nbfc", "sublan")})
    return loans.select(F.col("object_id").alias("sublan_id"),
                        F.when(F.col("product_id").isNotNull(), F.col("core_nbfc")).otherwise(F.col("scheme_nbfc")).alias("nbfc"))


def loan_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Static loan terms per loan from the product or scheme layout."""
    from lendlake.plans.loans.ledger import clean_ledger, loan_legs

    t = static_terms(read_table(spark, tables_dir, "sublan"), read_table(spark, tables_dir, "loan_scheme"),
                     read_table(spark, tables_dir, "lapp_meta"))
    legs = loan_legs(clean_ledger(read_table(spark, tables_dir, "loan_entries"), TERMS_COLUMNS))
    doc = legs.filter(F.col("norm_account") == "current meta").groupBy("sublan_id").agg(
        F.max(F.struct("id", "current_meta")).alias("_d"))
    doc = doc.select("sublan_id", F.try_to_date(_parsed_json("_d.current_meta", "end_date"), "yyyy-MM-dd")
                     .alias("_meta_end"))
    t = t.join(doc, "sublan_id", "left")
    end = F.when(F.col("product_or_scheme") == "product", F.coalesce("_meta_end", "_end_by_tenure"))
    return t.withColumns({"loan_end_date": end,
                          "loan_end_date_label": F.date_format(end, "dd MMMM, yyyy")}).drop("_meta_end", "_end_by_tenure")
