"""Bounce risk: the probability that a loan bounces a debit next month.

Features per loan month come from the monthly ledger measures (bounce history, billing,
receipts against billing, penalty dues, months on book); the label is whether the next month
has a bounce. A logistic regression (Spark ML, trained on executors) is fitted on loan months
whose next month is observed, holding out a deterministic fifth of loans to report accuracy,
and then scores the latest month of every active loan.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake import LEDGER_AS_OF
from lendlake.plans.loans.monthly import month_ledger_from_table
from lendlake.session import materialize

FEATURES = ("bounced_now", "bounces_3m", "cum_bounces", "billed", "paid_ratio", "penalty_dues",
            "months_on_book", "moratorium_month")


def bounce_features(months: DataFrame) -> DataFrame:
    w = Window.partitionBy("sublan_id").orderBy("obs_month")
    last3 = w.rowsBetween(-2, Window.currentRow)
    inst = F.col("m_inst").cast("double")
    return months.select(
        "sublan_id", "obs_month", "status_leg",
        (F.col("m_bounce_legs") > 0).cast("double").alias("bounced_now"),
        F.sum((F.col("m_bounce_legs") > 0).cast("double")).over(last3).alias("bounces_3m"),
        F.col("c_bounce_legs").cast("double").alias("cum_bounces"),
        (inst / 100.0).alias("billed"),
        F.when(inst > 0, F.col("m_bank_receipts").cast("double") / inst).otherwise(F.lit(1.0)).alias("paid_ratio"),
        ((F.col("c_late_payment_fees") + F.col("c_penalty_interest")).cast("double") / 100.0).alias("penalty_dues"),
        (F.row_number().over(w) - 1).cast("double").alias("months_on_book"),
        F.col("moratorium_month").cast("double").alias("moratorium_month"),
        F.lead((F.col("m_bounce_legs") > 0).cast("double"), 1).over(w).alias("label"),
    )


def bounce_scores(months: DataFrame, seed: int = 7) -> tuple[DataFrame, dict]:
    feats = bounce_features(months)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled = assembler.transform(feats.filter(F.col("label").isNotNull()))
    held_out = F.pmod(F.xxhash64("sublan_id"), F.lit(5)) == 0
    model = LogisticRegression(maxIter=20, regParam=0.01).fit(labelled.filter(~held_out))
    test = model.transform(labelled.filter(held_out))
    metrics = test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                       F.count("*").alias("rows")).first().asDict()
    latest = F.row_number().over(Window.partitionBy("sublan_id").orderBy(F.col("obs_month").desc()))
    active = (feats.withColumn("_rn", latest).filter(F.col("_rn") == 1)
              .filter(F.lower(F.trim("status_leg.v")) == "active"))
    scored = model.transform(assembler.transform(active))
    return scored.select("sublan_id", "obs_month", *FEATURES,
                         vector_to_array("probability")[1].alias("bounce_probability")), metrics


def bounce_risk_model(spark: SparkSession, tables_dir: str, as_of: date = LEDGER_AS_OF) -> DataFrame:
    """Probability of a bounce next month for every active loan, from its monthly history."""
    months = materialize(month_ledger_from_table(spark, tables_dir, as_of, ("due_date",)))  # fitting, metrics and scoring read it
    return bounce_scores(months)[0]
