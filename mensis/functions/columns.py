"""Column-level building blocks.

Everything here returns a ``pyspark.sql.Column`` so that it stays inside
whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, an optional point and fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# Leading or trailing white space of any kind (spaces, tabs, line breaks).
EDGE_SPACE = r"^\s+|\s+$"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space of every kind, not only blanks."""
    return F.regexp_replace(as_col(c), EDGE_SPACE, "")


def plain_decimal(c: str | Column) -> Column:
    """Text read as a plain decimal number after trimming; anything else is null.

    Thousands separators, '..', 'NaN', 'n/a' and empty text all give null, so
    NaN never enters a numeric column.
    """
    s = strip(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def nan_to_null(c: str | Column) -> Column:
    """Turn a floating NaN into null (Spark orders NaN above every number)."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def read_date(c: str | Column, formats: list[str]) -> Column:
    """First format that parses the trimmed text, as a date; null if none do.

    Formats with a time part keep only the date. Impossible calendar dates
    (30 February, month 13) do not parse.
    """
    s = strip(c)
    parsed = []
    for fmt in formats:
        if "H" in fmt:
            parsed.append(F.to_date(F.try_to_timestamp(s, F.lit(fmt))))
        else:
            parsed.append(F.try_to_date(s, fmt))
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def month_start(c: str | Column) -> Column:
    return F.trunc(as_col(c), "month")


def safe_corr(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Null instead of an error or NaN when either side is constant or there
    are fewer than two pairs.
    """
    y, x = as_col(y), as_col(x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((sxx > 0) & (syy > 0) & (F.regr_count(y, x) >= 2), clipped)


def pct_change(x: Column, base: Column) -> Column:
    """(x / base - 1) * 100, null when either is null or the base is zero."""
    return (F.try_divide(x, F.when(base != 0, base)) - 1) * 100


def risk_class(c: str | Column, low: float = 15.0, high: float = 25.0) -> Column:
    """Panel rule: Low below ``low``, Elevated from low to high inclusive, High above."""
    c = settled(c)
    return (
        F.when(c < low, "Low")
        .when(c <= high, "Elevated")
        .when(c > high, "High")
    )


def risk_zone(c: str | Column, low: float = 15.0, high: float = 25.0) -> Column:
    """Reporting rule: Low up to and including ``low``, Elevated up to ``high``, High above."""
    c = settled(c)
    return F.when(c <= low, "Low").when(c <= high, "Elevated").when(c > high, "High")


def zone_excess(c: str | Column, low: float = 15.0, high: float = 25.0) -> Column:
    """Excess over the reporting zone's floor; null for Low and for null input."""
    c, s = as_col(c), settled(c)
    return F.when(s > high, c - high).when(s > low, c - low)


def probability_band(c: str | Column) -> Column:
    c = as_col(c)
    return F.when(c < 0.3, "Low").when(c < 0.6, "Moderate").when(c >= 0.6, "High")


# Threshold tests compare values rounded to this many decimals, so a value
# that equals a cutoff in exact arithmetic (4.4 against a mean of 5.5 is an
# anomaly of exactly -0.2) is not pushed across it by binary rounding.
COMPARE_DECIMALS = 9


def settled(c: str | Column) -> Column:
    """The value as compared against thresholds (rounded to COMPARE_DECIMALS)."""
    return F.round(as_col(c), COMPARE_DECIMALS)


def flag(cond: Column) -> Column:
    """0/1 integer flag; a null condition gives 0."""
    return F.when(cond, 1).otherwise(0).cast("int")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months between two month-start dates."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")
