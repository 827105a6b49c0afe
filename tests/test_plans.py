"""Physical plans: filters reach the scans, partitions are pruned, and the heavy paths
stay in the JVM (no Python evaluation)."""

import contextlib
import datetime as dt
import io
import os
import re

from pyspark.sql import functions as F

from tidemark.plans import activity, ingest, maintenance, reports
from tidemark.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_day_filters_prune_partition_folders(spark, scratch):
    rows = [(f"t{i}", dt.date(2024, 6, 1) + dt.timedelta(i % 5)) for i in range(50)]
    spark.createDataFrame(rows, "tracking_id string, zPartKey date").write.partitionBy("zPartKey").parquet(f"{scratch}/t")
    df = reports.day_count_rows(spark.read.parquet(f"{scratch}/t"), "2024-06-03")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(zPartKey" in p and "2024-06-03" in p
    assert df.collect()[0]["row_count"] == 10
    assert maintenance.read_day_partition(spark, f"{scratch}/t", "2024-06-03").count() == 10
    assert maintenance.read_day_partition(spark, f"{scratch}/t", "2024-07-01").count() == 0


def test_scans_read_only_needed_columns_with_pushed_filters(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    p = plan(reports.action_signatures(read_table(spark, d, "activity"), "2024-06-15"))
    assert "ReadSchema: struct<action:string,user_id:string,zPartKey:date>" in p
    assert "PushedFilters: [IsNotNull(zPartKey), EqualTo(zPartKey,2024-06-15)" in p
    p = plan(ingest.capture_to_parquet(read_table(spark, d, "captures"), 2024, 12, "10000001"))
    assert "StringContains(capture_path,/2024/12/)" in p
    assert "ReadSchema: struct<capture_path:string,body:binary>" in p


def test_ingest_and_lifecycle_stay_in_the_jvm(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    flat = ingest.flatten_captures(read_table(spark, d, "captures"), "P", "2025-01-01 00:00:00")
    summary = activity.daily_user_summary(spark, activity.daily_distinct_users(read_table(spark, d, "activity")),
                                          "2024-01-01", "2024-02-01")
    for df in (flat, summary):
        assert not any(n in plan(df) for n in PYTHON_NODES)
    summary.collect()  # the adaptive plan shows code generation once it is final
    p = plan(summary)
    assert re.search(r"^\s*(\+- |:- )?\* ", p, re.M)  # whole-stage code generation spans
    assert "BroadcastHashJoin" in p  # per-day counts are broadcast to the spine


def test_skewed_series_is_windowed_per_bucket(spark):
    from tidemark.operators.timeseries import resample_interpolate
    df = spark.createDataFrame([("hot", dt.datetime(2024, 1, 1, 0, m), m) for m in range(0, 50, 7)],
                               "web_id string, timestamp timestamp, counts bigint")
    p = plan(resample_interpolate(df))
    # the reading-level window is partitioned by (series, bucket), never by series alone
    assert re.search(r"windowspecdefinition\(web_id#\d+, b#\d+L, t#\d+L ASC", p)
    assert not re.search(r"windowspecdefinition\(web_id#\d+, t#\d+L", p)
    assert not any(n in p for n in PYTHON_NODES)
