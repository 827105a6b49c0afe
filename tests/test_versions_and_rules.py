"""Event-day index, comparison of table versions, caller's rules, replaced days and long trees."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.rules import register_rule
from tidemark.plans import day_index, ingest, maintenance, networks, sites
from tidemark.sources import io

CAPTURES = "sequence_number bigint, hub_offset string, enqueued_time timestamp, hub_partition int, capture_path string, body binary"


def _capture(spark, folder, days):
    """A made-up capture file with one event for each of some days of July 2024; None is an event without a time."""
    at = dt.datetime(2024, 7, 9, tzinfo=dt.timezone.utc)
    rows = []
    for n, day in enumerate(days):
        body = {"context": {}, "type": "t", "uuid": f"{folder[-1]}{n}"}
        if day:
            body["injested"] = int(dt.datetime(2024, 7, day, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
        rows.append((n, "0", at, 0, f"capture/{folder[-1]}.avro", json.dumps(body).encode()))
    spark.createDataFrame(rows, CAPTURES).coalesce(1).write.mode("append").parquet(folder)


def test_day_index_grows_by_new_files_only(spark, scratch):
    read = lambda: spark.read.schema(CAPTURES).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
    _capture(spark, f"{scratch}/in/a", [1, 1, 2])
    first = day_index.update_day_index(read(), f"{scratch}/index")
    assert first.count() == 2
    _capture(spark, f"{scratch}/in/b", [3, None])
    _capture(spark, f"{scratch}/in/c", [3, 1])  # its second event is late
    for _ in range(2):
        index = day_index.update_day_index(read(), f"{scratch}/index")
    step_by_step = sorted(map(tuple, index.drop("data_file").collect()), key=repr)
    assert step_by_step == sorted(map(tuple, day_index.update_day_index(read(), f"{scratch}/at-once").drop("data_file").collect()), key=repr)
    assert ("capture/b.avro", None, 1) in step_by_step and len(step_by_step) == 6

    day = dt.date(2024, 7, 1)
    needed = day_index.captures_of_days(read(), index, day, dt.date(2024, 7, 2))
    assert sorted(f.rsplit("/", 2)[-2] for f in needed.inputFiles()) == ["a", "c"]
    assert day_index.captures_of_days(read(), index, dt.date(2024, 8, 1), dt.date(2024, 9, 1)).count() == 0
    loaded = day_index.backfill_indexed(read(), f"{scratch}/index", f"{scratch}/bronze", day, "2024-07-02", "2025-01-01", "P", ingest.LOAD_TIME)
    assert sorted(r.tracking_id for r in loaded.collect()) == ["a0", "a1", "c1"]


def test_replaced_days_lose_rows_that_are_gone(spark, scratch):
    table, day = f"{scratch}/table", lambda d: dt.date(2024, 1, d)
    rows = lambda *days: spark.createDataFrame([(day(d), d) for d in days], "date date, n int")
    found = lambda df: sorted(r.n for r in df.collect())
    assert found(io.replace_days(rows(1, 2, 3, 9), table, "date", day(1), day(5))) == [1, 2, 3]
    io.replace_days(rows(8), table, "date", day(8), day(9))
    assert found(io.replace_days(rows(2), table, "date", day(1), day(3))) == [2]
    assert found(spark.read.schema("n int, date date").parquet(table)) == [2, 3, 8]
    assert found(io.replace_days(rows(), table, "date", day(1), day(9))) == []


def test_version_comparison_is_null_safe_and_ignores_copies(spark):
    schema = "id int, `a.b` string, _old string"
    old = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "a", None), (3, "c", "x")], schema)
    new = spark.createDataFrame([(1, None, "x"), (2, "A", None), (4, None, None), (4, None, None)], schema).select("_old", "id", "`a.b`")
    found = sorted(map(tuple, maintenance.compare_versions(old, new).collect()), key=repr)
    assert found == [("added", 2, "A", None), ("added", 4, None, None), ("removed", 2, "a", None), ("removed", 3, "c", "x")]
    assert maintenance.compare_versions(new, old).where("change = 'added'").count() == 2
    assert maintenance.compare_versions(old, old).count() == 0


def test_rule_failures_and_nulls_give_null(spark):
    def rule(text):
        assert text is not None
        return None if text == "none" else str(10 // int(text))

    apply = register_rule(spark, "tenth", rule)
    values = spark.createDataFrame([("5",), ("0",), ("x",), (None,), ("none",), ("5",)], "v string")
    assert [r[0] for r in values.select(apply("v")).collect()] == ["2", None, None, None, None, "2"]
    assert spark.sql("select tenth('2')").first()[0] == "5"


@pytest.mark.parametrize("address, network", [
    ("10.1.2.3", "10.1.2.0/24"), ("2001:DB8:0:5::1", "2001:db8::/48"), ("2001:db8:5::", "2001:db8:5::/48"), ("::1", "::/48"),
    ("::ffff:1.2.3.4", "::/48"), ("0:1:2:3:4:5:6:7", "0:1:2::/48"), ("1:0:0::", "1::/48"), ("10.01.2.3", None), ("10.1.2.256", None), ("10.1.2", None),
    (" 10.1.2.3", None), ("10.1.2.3 ", None), ("fe80::1%eth0", None), ("", None), ("x", None), ("10.1.2.3/8", None), ("2001:db8::/32", None)])
def test_networks(spark, address, network):
    try:
        found = networks.network_of(address)
    except ValueError:
        found = None
    assert found == network


def test_visitors_are_counted_once_per_network(spark):
    rows = [("10.0.0.1", "u", "1"), ("10.0.0.1", "u", "1"), ("10.0.0.2", None, "2"), (None, "u", "3"), ("x", "v", "4"), ("::1", "u", "5")]
    activity = spark.createDataFrame(rows, "device_ip string, user_id string, tracking_id string")
    assert {tuple(r) for r in networks.visitors_by_network(activity).collect()} == {("10.0.0.0/24", 2, 1, 2), (None, 1, 2, 2), ("::/48", 1, 1, 1)}
    assert {tuple(r) for r in networks.visitors_by_network(activity, lambda a: a[:2]).collect()} == {("10", 2, 1, 2), (None, 0, 1, 1), ("x", 1, 1, 1), ("::", 1, 1, 1)}


def test_long_chains_rings_and_other_trees(spark):
    edges = [(i, i - 1) for i in range(1, 1001)] + [(5000, 500), (0, 7), (2000, 2001), (2001, 2000), (3001, 3000), (3000, None), (4000, 2000)]
    nodes = spark.createDataFrame(edges, "id long, parent_id long")
    found = {r.id: (r.parent_id, r.depth) for r in sites.hierarchy_descendants(spark, nodes, 0).collect()}
    assert found == {i: (i - 1, i) for i in range(1, 1001)} | {5000: (500, 501)}
    assert sites.hierarchy_descendants(spark, nodes, 9999).count() == 0
