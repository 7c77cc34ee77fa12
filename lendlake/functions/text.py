"""Column expressions for text: normalisation, numeric prefixes and contact numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Lower-cased text with leading and trailing blanks removed; NULL stays NULL."""
    return F.lower(F.trim(col_(c)))


def norm_r(c: str | Column) -> Column:
    """Lower-cased text with trailing blanks removed (leading blanks kept)."""
    return F.lower(F.rtrim(col_(c)))


def is_blank(c: str | Column) -> Column:
    """True for NULL or text that is empty after trimming."""
    return F.coalesce(F.trim(col_(c)) == F.lit(""), F.lit(True))


def blank_to_null(c: str | Column) -> Column:
    return F.when(~is_blank(c), col_(c))


def ci_in(c: str | Column, *values: str) -> Column:
    """Case- and blank-insensitive membership test; NULL text is not a member."""
    return F.coalesce(norm(c).isin([v.lower().strip() for v in values]), F.lit(False))


def ci_eq(c: str | Column, value: str) -> Column:
    return ci_in(c, value)


# A numeric prefix: optional minus, digits, optional fraction.
NUMERIC_PREFIX = r"^(-?[0-9]+(\.[0-9]+)?)"
INTEGER_PREFIX = r"^(-?[0-9]+)"


def numeric_prefix(c: str | Column, integer: bool = False) -> Column:
    """Leading number of the text as a string, or '0' when the text has none.

    NULL stays NULL. Mirrors a lenient cast that takes the leading number and ignores the rest.
    """
    pattern = INTEGER_PREFIX if integer else NUMERIC_PREFIX
    extracted = F.regexp_extract(col_(c), pattern, 1)
    return F.when(col_(c).isNull(), F.lit(None)).when(extracted == "", F.lit("0")).otherwise(extracted)


def cut(c: str | Column, n: int) -> Column:
    """The first n characters."""
    return F.substring(col_(c), 1, n)


# A mobile number fit for calling: ten digits starting 6-9, optionally after '+91' or '0'.
VALID_MOBILE = r"^(\+91|0)?[6-9][0-9]{9}\z"


def mobile_validity(c: str | Column) -> Column:
    """'valid' or 'invalid'; NULL, blanks, spaces and other prefixes are invalid."""
    return F.when(F.coalesce(col_(c).rlike(VALID_MOBILE), F.lit(False)), F.lit("valid")).otherwise(
        F.lit("invalid"))


def last_ten_digits(c: str | Column) -> Column:
    return F.substring(col_(c), -10, 10)
