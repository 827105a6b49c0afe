"""Irregular time series: regular-grid resampling with linear interpolation, chunked
(windowed) resampling and forward fill.

All arithmetic is native Spark: the next reading comes from ``lead`` over a window, grid
points from ``explode(sequence)``, and values from column arithmetic. No pandas.

Skew: one series may hold a third of all readings. Windows are therefore never
partitioned by the series key alone. Readings are grouped into (key, time bucket)
partitions, and the link from each bucket's last reading to the next bucket's first (or the
carry of the last known value into the next bucket) goes through a per-bucket summary
whose size is the number of buckets, not the number of readings. Long gaps are expanded
in chunks so that no single row materializes an unbounded array.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
MICROS = 1_000_000
EXPAND_CHUNK = 4096  # grid points materialized per array in one row


def _ceil_mult(x: Column, m: int) -> Column:
    return x + F.pmod(-x, F.lit(m))


def _floor_mult(x: Column, m: int) -> Column:
    return x - F.pmod(x, F.lit(m))


def mean_readings(df: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    """Non-NULL readings as (keys, t micros, v double); repeated times are averaged."""
    return (df.where(F.col(value).isNotNull() & F.col(ts).isNotNull())
            .groupBy(*keys, F.unix_micros(F.col(ts)).alias("t"))
            .agg(F.avg(F.col(value).cast("double")).alias("v")))


def next_reading(readings: DataFrame, keys: Sequence[str], bucket_us: int | None) -> DataFrame:
    """Each reading with the next reading of its group (t1, v1; NULL for the last).

    With ``bucket_us`` the lead runs inside (keys, bucket) partitions and each bucket's
    last reading is linked to the first reading of the following non-empty bucket.
    """
    if bucket_us is None:
        w = Window.partitionBy(*keys).orderBy("t")
        return readings.select(*keys, "t", "v", F.lead("t").over(w).alias("t1"), F.lead("v").over(w).alias("v1"))
    r = readings.withColumn("b", F.floor(F.col("t") / F.lit(bucket_us)).cast("bigint"))
    w = Window.partitionBy(*keys, "b").orderBy("t")
    inner = r.select(*keys, "b", "t", "v", F.lead("t").over(w).alias("t1"), F.lead("v").over(w).alias("v1"))
    firsts = r.groupBy(*keys, "b").agg(F.min("t").alias("ft"), F.min_by("v", "t").alias("fv"))
    wb = Window.partitionBy(*keys).orderBy("b")  # one row per bucket of the series
    links = firsts.select(*keys, "b", F.lead("ft").over(wb).alias("nt"), F.lead("fv").over(wb).alias("nv"))
    lasts = (inner.where(F.col("t1").isNull()).drop("t1", "v1")
             .join(links, [*keys, "b"], "left")
             .select(*keys, "b", "t", "v", F.col("nt").alias("t1"), F.col("nv").alias("v1")))
    return inner.where(F.col("t1").isNotNull()).unionByName(lasts).drop("b")


def expand_grid(segments: DataFrame, keys: Sequence[str], step_us: int) -> DataFrame:
    """Grid points of each segment [t, t1) (just t, if on the grid, for a last reading),
    valued by linear interpolation in time."""
    first = _ceil_mult(F.col("t"), step_us)
    last = F.coalesce(_floor_mult(F.col("t1") - 1, step_us), _floor_mult(F.col("t"), step_us))
    seg = segments.select(*keys, "t", "v", "t1", "v1", first.alias("g0"),
                          ((last - first) / F.lit(step_us)).cast("bigint").alias("nminus1"))
    seg = seg.where(F.col("nminus1") >= 0)
    chunked = seg.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                   F.floor(F.col("nminus1") / F.lit(EXPAND_CHUNK)).cast("bigint"))
                                        ).alias("chunk"))
    lo = F.col("chunk") * EXPAND_CHUNK
    hi = F.least(F.col("nminus1"), lo + (EXPAND_CHUNK - 1))
    pts = (chunked.select(*keys, "t", "v", "t1", "v1", "g0", F.explode(F.sequence(lo, hi)).alias("k"))
           .withColumn("g", F.col("g0") + F.col("k") * F.lit(step_us)))
    val = F.when(F.col("g") == F.col("t"), F.col("v")).otherwise(
        F.col("v") + (F.col("v1") - F.col("v")) * (F.col("g") - F.col("t")) / (F.col("t1") - F.col("t")))
    return pts.select(*keys, "g", val.alias("val"))


def resample_interpolate(df: DataFrame, keys: Sequence[str] = ("web_id",), ts: str = "timestamp",
                         value: str = "counts", step_seconds: int = 60,
                         bucket_seconds: int | None = DAY_SECONDS) -> DataFrame:
    """Each series on the epoch-aligned grid of ``step_seconds``, from the first grid point
    at or after its first reading to the last at or before its last; linear in time
    between readings, no extrapolation."""
    keys = list(keys)
    step_us = step_seconds * MICROS
    seg = next_reading(mean_readings(df, keys, ts, value), keys,
                       None if bucket_seconds is None else bucket_seconds * MICROS)
    pts = expand_grid(seg, keys, step_us)
    return pts.select(*keys, F.timestamp_micros("g").alias(ts), F.col("val").alias(value))


def resample_chunked(df: DataFrame, keys: Sequence[str] = ("web_id",), ts: str = "timestamp",
                     value: str = "counts", step_seconds: int = 60, size_seconds: int = 300,
                     slide_seconds: int = 180) -> DataFrame:
    """Resample inside each overlapping window [s, s + size), s a multiple of ``slide``,
    using only that window's readings, then average each grid time over the windows that
    produced it. Gaps no window spans stay unfilled."""
    keys = list(keys)
    win = F.window(F.col(ts), f"{size_seconds} seconds", f"{slide_seconds} seconds")
    windowed = df.select(*keys, ts, value, win.start.alias("_w"))
    gk = keys + ["_w"]
    seg = next_reading(mean_readings(windowed, gk, ts, value), gk, None)  # windows are short
    pts = expand_grid(seg, gk, step_seconds * MICROS)
    return (pts.groupBy(*keys, "g").agg(F.avg("val").alias(value))
            .select(*keys, F.timestamp_micros("g").alias(ts), value))


def forward_fill(df: DataFrame, keys: Sequence[str] = ("web_id",), ts: str = "timestamp",
                 value: str = "counts", out: str = "counts_filled",
                 bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Every row, with ``out`` = its value, else the value at the latest strictly earlier
    time of its series that has one (the maximum when several rows share that time)."""
    keys = list(keys)
    bucket_us = bucket_seconds * MICROS
    per_t = (df.where(F.col(ts).isNotNull())
             .groupBy(*keys, F.unix_micros(F.col(ts)).alias("t")).agg(F.max(value).alias("m"))
             .withColumn("b", F.floor(F.col("t") / F.lit(bucket_us)).cast("bigint")))
    w = Window.partitionBy(*keys, "b").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    inner = per_t.withColumn("prev_in", F.last("m", ignorenulls=True).over(w))
    # One row per (series, bucket): its last known value, then the running last value of
    # the earlier buckets, carried into each bucket's first readings.
    buckets = per_t.groupBy(*keys, "b").agg(
        F.max_by("m", F.when(F.col("m").isNotNull(), F.col("t"))).alias("blast"))
    wb = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carry_all = buckets.select(*keys, "b", F.last("blast", ignorenulls=True).over(wb).alias("carry_in"))
    prev = (inner.join(carry_all, [*keys, "b"], "left")
            .select(*keys, "t", F.coalesce("prev_in", "carry_in").alias("prev")))
    rows = df.withColumn("t", F.unix_micros(F.col(ts)))
    return (rows.join(prev, [*keys, "t"], "left")
            .select(*[c for c in df.columns], F.coalesce(F.col(value), F.col("prev")).alias(out)))


def exponential_smoothing(weight: float = 0.3) -> Callable[[pd.Series], pd.Series]:
    """Each value counts by ``weight``, the smoothed value before it by the rest."""
    return lambda values: values.ewm(alpha=weight, adjust=False).mean()


def per_series_day(readings: DataFrame, calculation: Callable[[pd.Series], pd.Series], result: str,
                   key: str = "web_id", ts: str = "timestamp", value: str = "counts") -> DataFrame:
    """Apply a caller's calculation to each series' readings of one UTC day, in time order.

    Readings of a series at the same time are replaced by their mean first, so a group holds
    one day's distinct times of one series. The calculation gets the values and returns as many.
    """
    means = (readings.where(F.col(value).isNotNull()).groupBy(key, ts).agg(F.avg(value).alias(value))
             .withColumn("day", F.floor(F.unix_seconds(ts) / 86400)))

    def apply(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(ts)
        return frame[[key, ts, value]].assign(**{result: calculation(frame[value])})

    types = dict(means.dtypes)
    return means.groupBy(key, "day").applyInPandas(apply, f"{key} {types[key]}, {ts} {types[ts]}, {value} double, {result} double")
