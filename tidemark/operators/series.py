"""Generated dimensions: number series, day and month spines, numeric bands.

Spines are generated from parameters with ``spark.range`` (split across tasks), never
collected from data, so their size is known before any join uses them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def to_day(value: str | dt.date | dt.datetime) -> dt.date:
    """A date or timestamp bound with any time of day cut off."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def number_series(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Inclusive integer series ``start .. end`` as column ``n``."""
    return spark.range(start, end + 1).select(F.col("id").alias("n"))


def day_count(start, end) -> int:
    """Days in the half-open range [start, end); 0 when end <= start."""
    return max((to_day(end) - to_day(start)).days, 0)


def date_spine(spark: SparkSession, start, end, inclusive: bool = False, name: str = "date") -> DataFrame:
    """One row per day of [start, end) (or [start, end] with ``inclusive``)."""
    s = to_day(start)
    n = day_count(s, end) + (1 if inclusive and to_day(end) >= s else 0)
    return spark.range(0, n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(name))


def month_starts(first: Column, last: Column) -> Column:
    """Array of month starts from the month of ``first`` to that of ``last``, inclusive;
    empty when ``last`` precedes ``first``."""
    a = F.trunc(first, "month")
    b = F.trunc(last, "month")
    return F.when(b >= a, F.sequence(a, b, F.expr("interval 1 month"))).otherwise(F.array().cast("array<date>"))


def band_count(lo: Column, hi: Column, width) -> Column:
    """Number of fixed-width bands starting at ``lo``: ceil((hi - lo) / width) + 1."""
    return (F.ceil((hi - lo) / F.lit(width)) + 1).cast("int")
