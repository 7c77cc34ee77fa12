"""Exact histogram of document lengths in tokens, and what it says about context limits.

Documents are counted by encoded length. Sums over all longer lengths then answer, for any limit,
how many documents are cut and how many tokens remain, without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.batches import text_slices
from lendlake.llm.rank_files import encode
from lendlake.session import materialize

SPAN = 1024


def length_histogram(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``n_tokens, n_docs``: how many documents have each encoded length; null texts have length 0."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                counts = [len(encode(text, path)) if text else 0 for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], names=["n_tokens"])

    return docs.select("text").mapInArrow(lengths, "n_tokens long").groupBy("n_tokens").agg(
        F.count("*").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """One row for each length that occurs, read as a context limit of ``n_tokens``.

    ``n_docs`` have this length; ``docs_longer`` and ``tokens_longer`` are the documents beyond the
    limit and all their tokens; ``tokens_within`` are those of documents that fit whole;
    ``tokens_truncated`` is what remains if longer documents are cut; ``share_within`` is the
    length's quantile. An empty histogram gives no rows.

    Lengths are summed in spans of SPAN, each in its own task, and then over the spans.
    """
    held = materialize(histogram.withColumn("span", F.floor(F.col("n_tokens") / SPAN)))
    spans = held.groupBy("span").agg(
        F.sum("n_docs").alias("span_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("span_tokens"))
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    above = spans.select(
        "span", F.coalesce(F.sum("span_docs").over(later), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("span_tokens").over(later), F.lit(0)).alias("tokens_above"),
        F.sum("span_docs").over(whole).alias("all_docs"), F.sum("span_tokens").over(whole).alias("all_tokens"))
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    n = F.col("n_tokens")
    return held.join(above, "span").select(
        "n_tokens", "n_docs",
        (F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("docs_longer"),
        (F.col("tokens_above") + F.coalesce(F.sum(F.col("n_docs") * n).over(longer), F.lit(0))).alias("tokens_longer"),
        "all_docs", "all_tokens",
    ).select(
        "n_tokens", "n_docs", "docs_longer", "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer")).alias("tokens_within"),
        (F.col("all_tokens") - F.col("tokens_longer") + n * F.col("docs_longer")).alias("tokens_truncated"),
        (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_within"))


def at_limits(totals: DataFrame, limits: list[int]) -> DataFrame:
    """``context_limit, docs_cut, tokens_kept`` for any limits, from ``context_totals``.

    The longest length up to a limit settles it; below the shortest length every document is cut.
    """
    wanted = F.explode(F.array(*[F.lit(limit).cast("long") for limit in limits])).alias("context_limit")
    fits = F.col("n_tokens") <= F.col("context_limit")
    last = F.max_by(F.struct("docs_longer", "tokens_within"), F.when(fits, F.col("n_tokens")))
    grouped = totals.select("*", wanted).groupBy("context_limit").agg(
        last.alias("last"), F.max(F.col("docs_longer") + F.col("n_docs")).alias("all_docs"))
    cut = F.coalesce("last.docs_longer", "all_docs")
    return grouped.select("context_limit", cut.alias("docs_cut"), (
        F.coalesce("last.tokens_within", F.lit(0)) + cut * F.col("context_limit")).alias("tokens_kept"))


def quantiles(totals: DataFrame, shares: list[float]) -> DataFrame:
    """``share, n_tokens``: the smallest length within which that share of the documents fits."""
    wanted = F.explode(F.array(*map(F.lit, shares))).alias("share")
    return totals.select("*", wanted).where("share_within >= share").groupBy("share").agg(
        F.min("n_tokens").alias("n_tokens"))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length histogram of ``documents`` with the totals at every length."""
    return context_totals(length_histogram(spark.read.parquet(f"{tables_dir}/documents.parquet")))
