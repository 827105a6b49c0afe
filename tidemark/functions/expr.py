"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
#: The first second of the year 1 and the last of the year 9999.
POSSIBLE_SECONDS = (-62_135_596_800, 253_402_300_799)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_DAY).cast("int"))


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a whole-second timestamp: floor(ms / 1000) seconds, 64-bit.

    NULL for times outside the years 1 to 9999, such as nanoseconds given as milliseconds.
    """
    seconds = F.floor(col_(ms).cast("bigint") / F.lit(1000)).cast("bigint")
    return F.when(seconds.between(*POSSIBLE_SECONDS), F.timestamp_seconds(seconds))


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; other text is unchanged."""
    c = col_(c)
    return F.when(c != F.lit(""), c)


def is_blank(c: str | Column) -> Column:
    c = col_(c)
    return c.isNull() | (c == F.lit(""))


def parse_date_any(c: str | Column, *patterns: str) -> Column:
    """First pattern that parses the whole text wins; NULL when none does."""
    c = col_(c)
    tries = [F.try_to_timestamp(c, F.lit(p)).cast("date") for p in patterns]
    return F.coalesce(*tries) if len(tries) > 1 else tries[0]


def plain_decimal(c: str | Column, precision: int = 19, scale: int = 4) -> Column:
    """Text written as a plain decimal number (optional sign, digits, optional fraction)."""
    c = col_(c)
    return F.when(c.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), c.try_cast(f"decimal({precision},{scale})"))


def plain_int(c: str | Column) -> Column:
    """Text written as a plain integer (optional sign, digits)."""
    c = col_(c)
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("int"))


def wildcard_regex(pattern: str) -> str:
    """A shell-style wildcard ('*' any run, '?' one character) as an anchored,
    case-insensitive Java regex matching the whole value."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch.isalnum():
            out.append(ch)
        else:
            out.append("\\" + ch if ch in r"\.^$|()[]{}+-/" else ch)
    return "(?is)^" + "".join(out) + "$"


def wildcard_match(c: str | Column, pattern: str) -> Column:
    """Case-insensitive whole-value wildcard match; NULL counts as the empty string."""
    return F.coalesce(col_(c), F.lit("")).rlike(wildcard_regex(pattern))


def calendar_columns(day: str | Column) -> dict[str, Column]:
    """Calendar attributes of a date: year, month, day of month, unpadded 'y-M',
    quarter and English weekday abbreviation."""
    d = col_(day)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "year_month": F.concat_ws("-", F.year(d).cast("string"), F.month(d).cast("string")),
        "quarter": F.quarter(d).cast("int"),
        "day_of_week": F.date_format(d, "EEE"),
    }


def percent_change(current: str | Column, previous: str | Column, places: int = 2) -> Column:
    """100 * (current - previous) / previous, rounded half up; NULL when previous is NULL or 0."""
    cur = col_(current).cast("decimal(20,0)")
    prev = col_(previous).cast("decimal(20,0)")
    return F.round(F.try_divide((cur - prev) * F.lit(100), prev), places)
