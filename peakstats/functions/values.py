"""Value columns: integer validation, truncation, guarded ratios, text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer literal: optional sign, then decimal digits only.
INTEGER_LITERAL_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_literal(text) -> Column:
    """64-bit value of text that is an integer literal; NULL for null, empty, 'n/a', '120.0'."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_LITERAL_PATTERN), t.try_cast("long"))


def hospitalized_status(text) -> Column:
    """'missing' (null or empty), 'valid' (integer literal) or 'rejected' (anything else)."""
    t = _col(text)
    return (F.when(t.isNull() | (t == ""), F.lit("missing"))
            .when(integer_literal(t).isNotNull(), F.lit("valid"))
            .otherwise(F.lit("rejected")))


def truncated_long(value) -> Column:
    """A number truncated toward zero as a 64-bit integer."""
    return _col(value).try_cast("long")


def percent_value(text) -> Column:
    """A number written with or without a trailing percent sign ('12.5%' reads as 12.5)."""
    return F.substring_index(_col(text), "%", 1).try_cast("double")


def last_field_value(*cols_left_to_right) -> Column:
    """The rightmost non-null of the given columns, truncated toward zero."""
    return truncated_long(F.coalesce(*[_col(c) for c in reversed(cols_left_to_right)]))


def guarded_ratio(numerator, denominator, as_float32: bool = False) -> Column:
    """numerator / denominator, 0 when the denominator is 0, NULL when either is NULL."""
    n, d = _col(numerator), _col(denominator)
    ratio = F.when(d == 0, F.lit(0.0)).otherwise(n.cast("double") / d.cast("double"))
    return ratio.cast("float") if as_float32 else ratio


def normalized_location(text) -> Column:
    """Location with surrounding white space removed and lower-cased; NULL when empty."""
    t = F.lower(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))
    return F.when(t != "", t)


def tag_list(text) -> Column:
    """Hashtags written as list text, such as ``['COVID19', 'masks']`` or ``COVID19, masks``,
    as an array of strings; NULL or an empty list gives NULL."""
    inner = F.regexp_replace(F.trim(_col(text)), r"^\[|\]$", "")
    items = F.transform(F.split(inner, ","), lambda x: F.regexp_replace(F.trim(x), r"^['\"]|['\"]$", ""))
    kept = F.filter(items, lambda x: x != "")
    return F.when(F.size(kept) > 0, kept)


def normalized_tags(tags) -> Column:
    """Hashtags lower-cased, null and empty elements removed, each tag once."""
    lowered = F.transform(_col(tags), lambda x: F.lower(x))
    return F.array_distinct(F.filter(lowered, lambda x: x.isNotNull() & (x != "")))


def float_text(value) -> Column:
    """A 32-bit float written in Java style: shortest round-trip digits, '.0' for whole
    numbers, and mantissa 'E' exponent below 0.001 or from 10^7 (such as '1.0E-4')."""
    return _col(value).cast("float").cast("string")
