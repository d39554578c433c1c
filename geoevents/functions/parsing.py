"""Parsing of raw text fields: dates, decimal numbers and whole numbers.

All parsers return null for text they cannot read instead of failing, so
they are safe with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written as yyyy, yyyy-M or yyyy-M-d, optionally followed by 'T' or a
# space and anything (a time of day), with surrounding white space.
DATE_PATTERN = r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?\s*$"
# The usual form, which needs no taking apart.
PLAIN_DATE = r"\A\d{4}-\d{2}-\d{2}\z"
# A decimal number, optionally in exponent form, or NaN / Infinity; commas
# are not decimal separators.
NUMBER_PATTERN = (r"^\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|Infinity)\s*$")
# A whole number with optional sign and surrounding white space.
WHOLE_PATTERN = r"^\s*[+-]?\d+\s*$"


def parse_event_date(text: Column) -> Column:
    """Event date from landed text; impossible days and other forms give null."""
    flags = "(?s)"
    y = F.regexp_extract(text, flags + DATE_PATTERN, 1)
    m = F.regexp_extract(text, flags + DATE_PATTERN, 2)
    d = F.regexp_extract(text, flags + DATE_PATTERN, 3)
    canon = F.concat_ws(
        "-", y,
        F.lpad(F.when(m == "", F.lit("1")).otherwise(m), 2, "0"),
        F.lpad(F.when(d == "", F.lit("1")).otherwise(d), 2, "0"))
    return (F.when(text.rlike(PLAIN_DATE), text.try_cast("date"))
            .when(text.rlike(flags + DATE_PATTERN), canon.try_cast("date")))


def parse_number(text: Column) -> Column:
    """Decimal number from landed text as a double, null when unreadable."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return text.isNull() | text.rlike(r"^\s*$")


def parse_whole(text: Column) -> Column:
    """Whole number from landed text as a bigint, null when not a whole number."""
    return F.when(text.rlike(WHOLE_PATTERN), F.regexp_replace(text, r"\s", "").try_cast("bigint"))


def in_box(lat: Column, lon: Column, box: tuple[float, float, float, float]) -> Column:
    """Inclusive bounding-box test; NaN and null fail it."""
    min_lat, max_lat, min_lon, max_lon = box
    ok = (lat >= min_lat) & (lat <= max_lat) & (lon >= min_lon) & (lon <= max_lon)
    return F.coalesce(ok & ~F.isnan(lat) & ~F.isnan(lon), F.lit(False))


def year_month(date: Column) -> Column:
    """yyyy-MM period text of a date."""
    return F.date_format(date, "yyyy-MM")
