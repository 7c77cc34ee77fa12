"""Entity-attribute-value stores: current values and pivots to typed columns.

Attribute stores hold one row per ``(object_id, coll_id, coll_type, meta_key)`` write, with
repeats and history. Jobs read them in two steps: resolve each key to its current value, then
pivot the keys they need into columns with one ``groupBy(object_id)`` and one conditional
aggregate per field, instead of one self-join per field.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EAV_KEY = ("object_id", "coll_id", "coll_type", "meta_key")


def latest_attributes(eav: DataFrame, key: Iterable[str] = EAV_KEY) -> DataFrame:
    """One row per key: newest stamp wins, then the greatest value (NULL lowest).

    A single aggregate with a ``max`` over ``(stamp, value, updated_by)``: no sort, and the
    partial aggregate collapses a hot object's rows before the shuffle.
    """
    key = list(key)
    extra = [c for c in ("updated_by",) if c in eav.columns]
    best = F.max(F.struct(F.col("stamp"), F.col("meta_value"), *[F.col(c) for c in extra]))
    return eav.groupBy(*key).agg(best.alias("_b")).select(
        *key, F.col("_b.meta_value").alias("meta_value"), F.col("_b.stamp").alias("stamp"),
        *[F.col(f"_b.{c}").alias(c) for c in extra])


def pivot_values(eav: DataFrame, fields: dict[str, Column], by: str | list[str] = "object_id",
                 value: Column | None = None) -> DataFrame:
    """Pivot: ``fields`` maps an output name to a condition selecting that field's rows.

    Each field takes the greatest ``value`` (default ``meta_value``) among its rows (one row
    per key after :func:`latest_attributes`, so usually the only one). Rows of other keys are
    filtered out first, which reaches the scan; objects that have none of the fields are left out.
    """
    by = [by] if isinstance(by, str) else by
    value = F.col("meta_value") if value is None else value
    wanted = eav.filter(reduce(or_, fields.values()))
    return wanted.groupBy(*by).agg(*[F.max(F.when(cond, value)).alias(name) for name, cond in fields.items()])


def has_key(eav: DataFrame, meta_key: str, by: str = "object_id") -> DataFrame:
    return eav.filter(F.col("meta_key") == meta_key).select(by).distinct()


def key_is(meta_key: str, coll_id: str | None = None, coll_type: str | None = None) -> Column:
    cond = F.col("meta_key") == meta_key
    if coll_id is not None:
        cond = cond & (F.col("coll_id") == coll_id)
    if coll_type is not None:
        cond = cond & (F.col("coll_type") == coll_type)
    return cond
