"""Administration reports: external tables, server counters and the history of site sizes."""

import datetime as dt
import decimal

from tidemark.plans import logs, sites
from tidemark.sources import io


def test_inventory_lists_external_tables_only(spark, scratch):
    name = "inventory_" + scratch.rsplit("-", 1)[-1].lower()
    io.create_database(spark, name, f"{scratch}/managed")
    spark.range(3).write.parquet(f"{scratch}/visits")
    assert io.external_table(spark, f"{name}.visits", f"{scratch}/visits", "id bigint").count() == 3
    spark.range(2).write.saveAsTable(f"{name}.own")
    rows = io.catalog_inventory(spark, name).collect()
    assert [(r.database, r.table_name, r.format.lower(), r.location.removeprefix("file:")) for r in rows] == [(name, "visits", "parquet", f"{scratch}/visits")]


def test_counters_are_picked_converted_and_judged(spark):
    at = dt.datetime(2024, 6, 1)
    counters = [("a", at, "SQL:Buffer Manager", "Page life expectancy ", 300), ("b", at, "SQL:Buffer Manager", "page life expectancy", 301),
                ("a", at, "SQL:Memory Manager", "Total Server Memory (KB)", 1536), ("a", at, "SQL:Buffer Node", "Page life expectancy", 5),
                ("c", at, "SQL:Memory Manager", "Target Server Memory (KB)", None), ("a", at, None, None, 1)]
    found = logs.counter_report(spark, spark.createDataFrame(counters, "host string, captured_at timestamp, object_name string, counter_name string, cntr_value bigint"))
    assert {(r.host, r.metric, r.value, r.unit, r.status) for r in found.collect()} == {
        ("a", "page_life_expectancy", decimal.Decimal(300), "s", "low"), ("b", "page_life_expectancy", decimal.Decimal(301), "s", "ok"),
        ("a", "total_server_memory", decimal.Decimal("1.5"), "MB", None), ("c", "target_server_memory", None, "MB", None)}


def test_site_sizes_are_appended_by_day(spark, scratch):
    exported = spark.createDataFrame([("A", "http://a", 3 << 29), ("B", "http://b", None)], "title string, url string, bytes bigint")
    for day in ("2024-06-01", "2024-06-02"):
        sites.append_usage_history(sites.usage_snapshot(exported, day), f"{scratch}/history")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/history").collect())
    assert lines == ["2024-06-01*A*http://a*1.5", "2024-06-01*B*http://b*", "2024-06-02*A*http://a*1.5", "2024-06-02*B*http://b*"]
