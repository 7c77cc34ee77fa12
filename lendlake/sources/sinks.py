"""Table writes for jobs that replace, insert or update rows by key on Parquet.

Parquet has no in-place update, so a changed table is written as a new version folder and
readers take the newest complete version. Versions are named by a caller-chosen sequence
number (a stream's batch id), so re-running the same step rewrites the same version with the
same rows: replays are harmless. A version is never written over the one it is read from.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def newest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The newest version (older than ``before``) whose write finished, or None.

    Folders are looked at from the newest on, so the cost doesn't grow with a table's history.
    """
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    numbers = sorted((int(name[len(VERSION_PREFIX):]) for name in names if name.startswith(VERSION_PREFIX)), reverse=True)
    for number in numbers:
        if (before is None or number < before) and fs.exists(root.suffix(f"/{VERSION_PREFIX}{number}/_SUCCESS")):
            return number
    return None


def read_before(spark: SparkSession, table_dir: str, version: int | None, schema=None) -> DataFrame | None:
    """The newest complete version older than ``version`` (the base a replayed step starts from)."""
    newest = newest_version(spark, table_dir, version)
    if newest is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table_dir}/{VERSION_PREFIX}{newest}")


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The newest complete version of a versioned table, or None if there is none."""
    return read_before(spark, table_dir, None, schema)


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/{VERSION_PREFIX}{version}")


def replace_by_key(current: DataFrame | None, rows: DataFrame, keys: Iterable[str],
                   requested: DataFrame | None = None) -> DataFrame:
    """Rows of ``current`` whose key was not requested, plus the new ``rows``.

    ``requested`` holds the keys being rebuilt (default: the keys of ``rows``), so an entity
    that now has no rows disappears from the table.
    """
    keys = list(keys)
    if current is None:
        return rows
    req = (requested if requested is not None else rows).select(*keys).distinct()
    return current.join(req, keys, "left_anti").unionByName(rows.select(*current.columns))


def first_per_key(rows: DataFrame, keys: Iterable[str], order: Iterable[str] = ()) -> DataFrame:
    """The first row of each key by the columns ``order``, then by all others."""
    keys = list(keys)
    rest = [c for c in rows.columns if c not in keys]
    if not rest:
        return rows.distinct()
    first = F.min_by(F.struct(*rest), F.struct(*order, *rest)).alias("_first")
    return rows.groupBy(*keys).agg(first).select(*keys, "_first.*").select(*rows.columns)


def insert_missing(current: DataFrame | None, rows: DataFrame, keys: Iterable[str], order: Iterable[str] = ()) -> DataFrame:
    """Insert rows whose key is absent; an existing key wins, then the first new row by ``order``."""
    new = missing_rows(current, rows, keys, order)
    return new if current is None else current.unionByName(new)


def missing_rows(current: DataFrame | None, rows: DataFrame, keys: Iterable[str], order: Iterable[str] = ()) -> DataFrame:
    """What :func:`insert_missing` adds."""
    keys = list(keys)
    new = first_per_key(rows, keys, order)
    return new if current is None else new.join(current.select(*keys), keys, "left_anti").select(*current.columns)


def update_from(current: DataFrame, changes: DataFrame, keys: Iterable[str], columns: Iterable[str]) -> DataFrame:
    """Set ``columns`` from ``changes`` on matching keys; unmatched rows keep their values.

    A matched NULL is written as NULL (not kept), as an update would.
    """
    keys, columns = list(keys), list(columns)
    ch = changes.select(*keys, F.struct(*columns).alias("_new"), F.lit(True).alias("_hit")).dropDuplicates(keys)
    joined = current.join(ch, keys, "left")
    return joined.select(*[F.when(F.col("_hit"), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in current.columns])


def next_version(spark: SparkSession, table_dir: str) -> int:
    newest = newest_version(spark, table_dir)
    return 0 if newest is None else newest + 1


def publish(spark: SparkSession, table_dir: str, change, version: int | None = None) -> int:
    """Write ``change(current)`` as the next version of ``table_dir`` and return its number.

    ``change`` maps the newest complete version (None for a new table) to the new table. The
    new version is materialised before the previous one could ever be removed, and no version
    is written over the folder it reads from.
    """
    v = next_version(spark, table_dir) if version is None else version
    base = read_before(spark, table_dir, v)
    write_version(change(base), table_dir, v)
    return v


def append_missing(spark: SparkSession, table_dir: str, rows: DataFrame, keys: Iterable[str],
                   order: Iterable[str] = ()) -> int:
    """Add the rows whose key is absent to the newest version, writing nothing else; return its number.

    A repeated call finds its keys and adds nothing.
    """
    version = newest_version(spark, table_dir)
    new = missing_rows(read_latest(spark, table_dir), rows, keys, order)
    version = 0 if version is None else version
    new.write.mode("append").parquet(f"{table_dir}/{VERSION_PREFIX}{version}")
    return version


# --------------------------------------------------------------------------------------------
# Tables partitioned by a bucket of their key, for jobs that keep rebuilding a few entities. A step
# overwrites the partitions of the entities' buckets and leaves the others alone.

BUCKETS = 64


def bucket_of(key: str) -> Column:
    """The bucket of a key, by a hash that is the same in every run."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS)).cast("int")


def last_step(spark: SparkSession, table_dir: str) -> int | None:
    """The newest step whose rows are safe, or None before the first."""
    return newest_version(spark, f"{table_dir}_steps")


def read_buckets(spark: SparkSession, table_dir: str, buckets: Iterable[int] | None = None) -> DataFrame | None:
    """A partitioned table, or some of its buckets; None before its first step."""
    fs, path = _fs(spark, table_dir)
    if not fs.exists(path):
        return None
    rows = spark.read.parquet(table_dir)
    if buckets is not None:
        rows = rows.where(F.col("_bucket").isin(list(buckets)))
    return rows.where("_is_row").drop("_is_row", "_bucket")


def replace_in_buckets(spark: SparkSession, table_dir: str, rows: DataFrame, key: str, requested: DataFrame,
                       buckets: Iterable[int], step: int) -> None:
    """Put ``rows`` in place of all rows of the ``requested`` keys, whose buckets are ``buckets``.

    The new content of these buckets is first written to a folder of the step beside the table, then
    over their partitions. A step that is repeated after a crash only copies that folder again, so
    rows of other entities survive even if the crash came between removing and renaming partitions.
    """
    buckets = sorted(set(buckets)) or [0]
    if last_step(spark, table_dir) != step:
        merged = replace_by_key(read_buckets(spark, table_dir, buckets), rows, [key], requested)
        # A marker in each bucket has its partition overwritten even if no row is left in it.
        markers = spark.createDataFrame([(bucket, False) for bucket in buckets], "_bucket int, _is_row boolean")
        write_version(merged.withColumns({"_bucket": bucket_of(key), "_is_row": F.lit(True)})
                      .unionByName(markers, allowMissingColumns=True), f"{table_dir}_steps", step)
    (spark.read.parquet(f"{table_dir}_steps/{VERSION_PREFIX}{step}").hint("rebalance", F.col("_bucket")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(table_dir))
