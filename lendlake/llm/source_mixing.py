"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a word budget: its weight's share of the total, but no more than ``max_epochs``
times what it holds. Whole epochs of a source come first; the rest of the budget goes to a random
order of its documents in which a document's exponential key, scaled by its quality weight,
decides its place. Keys are hashes of doc_id, so runs agree.

Budgets are met without sorting a source in one task: keys fall into ordered buckets, the sums of
buckets show in which one the budget ends, and only that bucket's rows are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.quality_rules import WORD
from lendlake.session import materialize

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
BUCKETS = 4096
LEAST_WEIGHT = 0.25
SEED = 17


def text_size(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(chars: Column, size: Column) -> Column:
    """How strongly a document is drawn: 1 for usual mean word lengths, LEAST_WEIGHT for others."""
    return F.when(chars.between(3 * size, 12 * size), F.lit(1.0)).otherwise(F.lit(LEAST_WEIGHT))


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds ``weight``: sources by code point, null last, take the given weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to rows ``source, source_size, weight``.

    Targets share the total size by weight; one that exceeds ``max_epochs`` times its source's
    size stops there, and the excess is shared among the others by weight, until none exceeds.
    So sources reach their limit in the order of limit by weight. With the limits of those
    before a source taken off the total, what is left for each unit of weight shows whether the
    source reaches its own; the level at the first that does not holds for it and all after it.
    The windows run over one row for each source.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy((limit / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.withColumn("limit", limit).withColumn("level", left / weight_left)
    short = F.col("limit") > F.col("level") * F.col("weight")
    level = F.first(F.when(short, F.col("level")), ignorenulls=True).over(everything)
    return levels.withColumn("target", F.least("limit", level * F.col("weight"))).drop("limit", "level")


def arrival_key(doc_id: Column, weight: Column, seed: int = SEED) -> Column:
    """Exponential key with rate ``weight``, from a hash of doc_id."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11)
    return -F.log((bits + F.lit(0.5)) * F.lit(2.0 ** -53)) / weight


def words_taken(docs: DataFrame, targets: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Adds ``taken``, the words the mix takes of each row of ``source, size, key, tie``.

    ``targets`` has ``source, source_size, target``. The document at which a budget ends gives
    only the words still missing, so a source's words add up to its rounded target. Buckets are even
    for keys of LEAST_WEIGHT; of those with weight 1, one holds at most 1 / LEAST_WEIGHT times as many.
    """
    bucket = F.floor((1 - F.exp(-LEAST_WEIGHT * F.col("key"))) * buckets)
    placed = docs.withColumn("bucket", F.least(bucket, F.lit(buckets - 1)))
    budget = F.round("target").cast("long")
    plan = targets.select(
        F.col("source").alias("of"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(
            F.lit(0)).cast("long").alias("epochs"),
    ).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    in_order = Window.partitionBy("source").orderBy("bucket")
    upto = sums.withColumn("upto", F.sum("held").over(in_order))
    ends = (upto.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .where("upto - held < rest and upto >= rest")
            .groupBy("of").agg(F.min("bucket").alias("last"), F.min(F.col("upto") - F.col("held")).alias("passed")))
    plan = plan.join(ends.withColumnRenamed("of", "ending"), F.col("of").eqNullSafe(F.col("ending")), "left").drop("ending")
    known = placed.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    whole = F.when(F.col("bucket") < F.coalesce("last", F.lit(-1)), F.col("size")).otherwise(F.lit(0))
    is_last = F.coalesce(F.col("bucket") == F.col("last"), F.lit(False))
    before = (Window.partitionBy("source").orderBy("key", "doc_id", "tie", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    room = F.col("rest") - F.col("passed") - F.coalesce(F.sum("size").over(before), F.lit(0))
    split = known.where(is_last).withColumn("part", F.greatest(F.lit(0), F.least("size", room)))
    done = known.where(~is_last).withColumn("part", whole).unionByName(split)
    return done.withColumn("taken", F.col("epochs") * F.col("size") + F.col("part")).drop(
        "bucket", "epochs", "rest", "last", "passed", "part")


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
          carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` and the ``carried`` columns for every row.

    ``taken`` counts the words that the mix takes of the row, repeats included: 0 to
    ``max_epochs`` times its size. A null or empty text has size 0; null is a source of its own,
    apart from the empty name. Rows that repeat are drawn one by one. An empty table gives none.
    """
    sized = materialize(
        docs.select("doc_id", "source", text_size(F.col("text")).alias("size"),
                    F.length("text").alias("chars"), F.xxhash64("text").alias("tie"), *carried)
        .withColumn("key", arrival_key(F.col("doc_id"), quality_weight(F.col("chars"), F.col("size"))))
        .drop("chars"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(cycled_weights(sources, weights), max_epochs))
    return words_taken(sized, targets).select(
        "doc_id", "source", "size", "source_size", "target", "taken", *carried)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every row of ``documents``."""
    return mixed(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def repeated_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                       max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns as they were.

    Copies are whole: the document at which a source's budget ends is taken once more if at least
    half of its words fit, and documents without words are left out. Rows are told apart by a number
    that is written with them, so doc_id may be null or repeat; a document that is taken again keeps it.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"),
                                   F.struct(*[F.col(f"`{n}`") for n in docs.columns]).alias("doc")))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = (mixed(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), weights, max_epochs, ("row",))
              .where("size > 0 and 2 * taken >= size").select("row", times.alias("copies")))
    return (rows.join(copies, "row")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*[F.col(f"doc.`{n}`") for n in docs.columns]))
