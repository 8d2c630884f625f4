"""Typing of text fields. Every cast is a ``try_cast`` so bad input becomes null instead of
failing the job, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from area_analytics.functions.columns import as_column

# Export timestamps: month/day/year with a 12-hour clock, e.g. 01/15/2019 01:16:14 AM.
EXPORT_TIMESTAMP = "MM/dd/yyyy hh:mm:ss a"
# Export dates: month/day/year, e.g. 05/21/2020.
EXPORT_DATE = "MM/dd/yyyy"


def try_cast(c, to: str) -> Column:
    """Cast that yields null where the value does not convert."""
    return as_column(c).try_cast(to)


def strip_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks, form feeds)."""
    return F.regexp_replace(as_column(c), r"^\s+|\s+$", "")


def to_int(c) -> Column:
    """Decimal integer text to a 32-bit int; null when empty, malformed or too large."""
    return try_cast(c, "int")


def to_long(c) -> Column:
    return try_cast(c, "bigint")


def to_double(c) -> Column:
    return try_cast(c, "double")


def to_zip(c, strip: bool = True) -> Column:
    """ZIP text to an integer: ``07030`` gives 7030; blank, ``N/A`` and ZIP+4 give null."""
    c = as_column(c)
    return to_int(strip_space(c) if strip else c)


def to_decimal(c, precision: int = 10, scale: int = 6) -> Column:
    """Decimal text rounded half-up to ``scale`` places; null if unparseable or too large."""
    return try_cast(c, f"decimal({precision},{scale})")


def to_timestamp(c, fmt: str = EXPORT_TIMESTAMP) -> Column:
    """Wall-clock timestamp from text in ``fmt``; null when it does not parse."""
    return F.try_to_timestamp(as_column(c), F.lit(fmt))


def to_date(c, fmt: str = EXPORT_DATE) -> Column:
    """Date from text in ``fmt``; null when it does not parse."""
    return F.to_date(to_timestamp(c, fmt))


def cast_columns(df, types: dict[str, str]):
    """Cast the named columns in place, leaving the others and the column order alone."""
    return df.select(*[to_col(name, types) for name in df.columns])


def to_col(name: str, types: dict[str, str]) -> Column:
    return try_cast(name, types[name]).alias(name) if name in types else F.col(name)


def utc_month_index(ts) -> Column:
    """12 x year + month of an instant, read on the UTC calendar whatever the session zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), as_column(ts).cast("timestamp_ntz"))
    return F.year(wall) * 12 + F.month(wall)


def month_index(ts) -> Column:
    """12 x year + month of a wall-clock timestamp."""
    ts = as_column(ts)
    return F.year(ts) * 12 + F.month(ts)
