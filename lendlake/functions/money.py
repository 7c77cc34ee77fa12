"""Exact money arithmetic in integer cents.

Amounts are ``decimal(12,2)``. Sums of them in Spark widen past 18 digits, where decimals
are held as big-number objects and every add allocates. Jobs therefore convert each leg to a
``long`` count of cents once, do all sums, running windows and comparisons on longs (exact,
code-generated), and convert back to the declared decimal type at the output.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """A scale-2 decimal as a long number of cents (exact)."""
    return (_c(c) * F.lit(100).cast("decimal(3,0)")).cast("long")


def from_cents(c: str | Column, precision: int = 22) -> Column:
    """A long number of cents as ``decimal(precision, 2)``."""
    return (_c(c).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(T.DecimalType(precision, 2))
