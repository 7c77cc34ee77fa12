"""Quality rules as a ledger of failure bits, to which versioned policies are applied.

Every rule is evaluated once for each document. The ledger keeps the measurements and one long
whose bits say which rules failed, so that a new policy, or the effect of dropping a rule, is a
matter of bitwise arithmetic and never reads the texts again. All steps are built-in column
functions of one row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Rule: when a document fails it. The position in this table is the rule's bit.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "4 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}
BASE_RULES = ("too_few_words", "repeated_passages")

# A policy names the rules that count. Published versions never change.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": BASE_RULES,
    "v2": tuple(RULES),
}
CURRENT_POLICY = "v2"


def bits(rules: tuple[str, ...]) -> int:
    """The mask in which the bits of these rules are set."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def with_value(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def window_hashes(words: Column) -> Column:
    """Hashes of all windows of WINDOW words: each doubling joins two neighbouring half windows."""
    def doubled(hashes: Column, reach: int) -> Column:
        return with_value(hashes, lambda own: F.transform(
            own, lambda h, k: F.xxhash64(h, F.get(own, k + reach))))

    hashes, reach = F.transform(words, lambda word: F.xxhash64(word)), 1
    while reach < WINDOW:
        hashes, reach = doubled(hashes, reach), 2 * reach
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def repeat_words(words: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur at least twice in the text.

    Only if any window repeats are the windows sorted, with their positions; then each repeated
    window adds the words up to the next one's start.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(placed: Column) -> Column:
        twice = F.transform(placed, lambda w, k: F.when(
            (w["h"] == F.get(placed, k - 1)["h"]) | (w["h"] == F.get(placed, k + 1)["h"]), w["at"]))
        return F.sort_array(F.filter(twice, lambda at: at.isNotNull()))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      with_value(with_value(placed, repeated), covered)).otherwise(F.lit(0).cast("long"))

    return with_value(window_hashes(words), count)


def measured(docs: DataFrame) -> DataFrame:
    """The documents with one column for each measurement; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    words = F.filter(F.split(text, BLANK + "+"), lambda word: word != "")
    line_counts = with_value(lines, lambda own: F.struct(
        F.size(own).cast("long").alias("n_lines"),
        (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines")))
    word_counts = with_value(words, lambda own: F.struct(
        F.size(own).cast("long").alias("n_words"),
        F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
        repeat_words(own).alias("n_repeat_words")))
    return docs.withColumns({
        "_lines": line_counts,
        "_words": word_counts,
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    }).select("*", "_words.*", "_lines.*").drop("_words", "_lines")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures``, a long with one bit for each rule that failed.

    One row for each input row, repeated rows and rows without doc_id included. A null or empty
    text has no words and fails ``too_few_words``.
    """
    measures = measured(docs.select("doc_id", "text")).drop("text")
    failures = sum(
        (F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
         for k, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return measures.withColumn("failures", failures)


def fails(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row fails the policy."""
    return F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy])).cast("long")) != 0


def ablations(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail nothing else.

    The latter would come back if the rule were dropped. Rows are first counted by failure bits,
    so only as many rows as there are bit patterns are shuffled.
    """
    mask = F.lit(bits(POLICIES[policy])).cast("long")
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("failures")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(bits((rule,))).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    each = patterns.select("failures", "n", F.inline(rules))
    hit = F.col("failures").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("failures") == F.col("bit"), F.col("n"))), F.lit(0)).alias("only_this"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every row of ``documents``."""
    base = F.col("failures").bitwiseAND(F.lit(bits(BASE_RULES)).cast("long")) != 0
    return rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & ~fails()).alias("kept"), "n_lines", "n_capitals", "failures")


def passing(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents that pass the policy, with their columns as they were."""
    names = docs.columns
    held = docs.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("doc"))
    ledger = rule_ledger(held.select(F.col("doc").alias("doc_id"), F.col("doc.text").alias("text")))
    return ledger.where(~fails(policy)).select("doc_id.*")
