import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import maintenance as mt
from tidemark.sources import files


def _days(spark, n_days=4, per_day=25):
    rows = [(f"t{d}-{i}", f"u{i % 7}", dt.date(2024, 6, 1) + dt.timedelta(d)) for d in range(n_days) for i in range(per_day)]
    return spark.createDataFrame(rows, "tracking_id string, user_id string, zPartKey date")


def test_compaction_keeps_rows_and_bounds_files(spark, scratch):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    _days(spark).repartition(6).write.partitionBy("zPartKey").parquet(src)
    report = mt.compact_table(spark, src, dst, target_bytes=1 << 30).collect()
    assert all(r["rows_before"] == r["rows_after"] == 25 for r in report)
    per_day = {r["zPartKey"]: r["files"] for r in mt.files_per_partition(spark, dst).collect()}
    assert set(per_day.values()) == {1}
    a = sorted(spark.read.parquet(src).collect())
    b = sorted(spark.read.parquet(dst).select(*spark.read.parquet(src).columns).collect())
    assert a == b


def test_compaction_deals_a_large_day_over_several_files(spark, scratch):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    _days(spark, n_days=2, per_day=4000).repartition(12).write.partitionBy("zPartKey").parquet(src)
    size = min(r["bytes"] for r in mt.files_per_partition(spark, src).collect())
    report = mt.compact_table(spark, src, dst, target_bytes=size // 4).collect()
    assert [(r["rows_before"], r["rows_after"]) for r in report] == [(4000, 4000)] * 2
    before, after = ({r["zPartKey"]: r for r in mt.files_per_partition(spark, root).collect()} for root in (src, dst))
    assert all(3 <= after[day]["files"] <= before[day]["bytes"] / (size // 4) + 1 for day in before)
    assert sorted(spark.read.parquet(src).collect()) == sorted(spark.read.parquet(dst).collect())


@pytest.mark.parametrize("cluster_by", [None, "user_id"])
def test_compaction_of_a_larger_table_has_more_writers(spark, scratch, monkeypatch, cluster_by):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    _days(spark, n_days=60).repartition(2, "zPartKey").write.partitionBy("zPartKey").parquet(src)
    stored = sum(r["bytes"] for r in mt.files_per_partition(spark, src).collect())
    monkeypatch.setattr(mt, "WRITER_BYTES", stored // 50)
    mt.compact_table(spark, src, dst, cluster_by=cluster_by)
    written = mt.partition_files(spark, dst).selectExpr("regexp_extract(path, 'part-([0-9]+)', 1) as task").distinct().count()
    assert written > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_clustered_files_hold_separate_ranges(spark, scratch):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    # half of the first day belongs to one user, some rows to none; the second day is small
    rows = [(f"t{i}", None if i % 50 == 0 else "u500" if i % 2 else f"u{i % 1000:03}", dt.date(2024, 6, 1)) for i in range(20000)]
    rows += [(f"s{i}", f"u{i}", dt.date(2024, 6, 2)) for i in range(9)] * 2
    spark.createDataFrame(rows, "tracking_id string, user_id string, zPartKey date").repartition(6).write.partitionBy("zPartKey").parquet(src)
    size = max(r["bytes"] for r in mt.files_per_partition(spark, src).collect())
    report = mt.compact_table(spark, src, dst, target_bytes=size // 8 + 1, cluster_by="user_id").collect()
    assert {(r["rows_before"], r["rows_after"]) for r in report} == {(20000, 20000), (18, 18)}
    key = lambda r: (r["user_id"] or "", r["tracking_id"])
    assert sorted(spark.read.parquet(src).collect(), key=key) == sorted(spark.read.parquet(dst).collect(), key=key)
    ranges = mt.file_ranges(spark, dst, "user_id").collect()
    large = sorted((r["lowest"], r["highest"], r["rows"]) for r in ranges if r["zPartKey"].day == 1)
    assert len(large) == 8 and len(ranges) == 9
    assert all(a[1] <= b[0] for a, b in zip(large, large[1:]))
    assert max(n for *_, n in large) < 2 * 20000 / 8
    assert sum(low <= "u100" <= high for low, high, _ in large) <= 2


def test_footers_name_a_storage_system_that_cannot_be_read(scratch):
    with pytest.raises(ValueError, match="footers on nosuch://"):
        mt.read_footer("nosuch://host/part-0.parquet")


def test_missing_partitions_ignore_markers(spark, scratch):
    root = f"{scratch}/t"
    _days(spark, 2).where(F.col("zPartKey") != F.lit(dt.date(2024, 6, 1))).write.partitionBy("zPartKey").parquet(root)
    files.touch(spark, f"{root}/zPartKey=2024-06-01/_SUCCESS")  # a folder holding only a marker
    got = sorted(r["missing_day"] for r in mt.missing_partitions(spark, root, "2024-06-01", "2024-06-04").collect())
    assert got == [dt.date(2024, 6, 1), dt.date(2024, 6, 3)]


def test_merge_schema_read_unions_columns(spark, scratch):
    root = f"{scratch}/m"
    spark.createDataFrame([("e1", "view"), ("e2", None)], "tracking_id string, action string").write.parquet(f"{root}/zPartKey=2024-02-29")
    spark.createDataFrame([("e3", "10.0.0.9")], "tracking_id string, device_ip string").write.parquet(f"{root}/zPartKey=2024-03-01")
    rows = {r.tracking_id: (r.action, r.device_ip, str(r.zPartKey)) for r in mt.merge_schema_read(spark, root).collect()}
    assert rows == {"e1": ("view", None, "2024-02-29"), "e2": (None, None, "2024-02-29"), "e3": (None, "10.0.0.9", "2024-03-01")}


def _drift(spark, root):
    base = _days(spark, 3, 10).withColumn("zLoadDate", F.lit("2024-06-02 10:00:00.5").cast("timestamp"))
    legacy = F.col("tracking_id").rlike("[02468]$")
    base.where(legacy).select("tracking_id", F.col("user_id").alias("u"), F.col("zLoadDate").cast("string").alias("zLoadDate"),
                              "zPartKey").withColumn("user_id", F.lit(7).cast("bigint")).drop("u") \
        .write.mode("append").partitionBy("zPartKey").parquet(root)
    base.where(~legacy).write.mode("append").partitionBy("zPartKey").parquet(root)


def test_drift_audit_and_repairs(spark, scratch):
    root = f"{scratch}/drift"
    _drift(spark, root)
    audit = mt.schema_drift_audit(spark, root, ["user_id", "zLoadDate"]).collect()
    assert {(r["column_name"], r["type_name"]) for r in audit} == {("user_id", "bigint"), ("user_id", "string"),
                                                                   ("zLoadDate", "string"), ("zLoadDate", "timestamp")}
    mixed = mt.repair_mixed_files(spark, root, "2024-06-02", f"{scratch}/fixed", columns=["user_id", "zLoadDate"])
    assert set(mixed.columns) == {"tracking_id", "user_id", "zLoadDate", "zPartKey"}
    assert mixed.count() == 10 and dict(mixed.dtypes)["zLoadDate"] == "string"
    assert {r["zLoadDate"] for r in mixed.collect()} == {"2024-06-02 10:00:00.5"}
    casts = {"user_id": mt.to_string_type, "zLoadDate": mt.to_timestamp_type}
    out = mt.repair_partition_types(spark, root, "2024-06-01", "2024-06-03", casts)
    assert out.count() == 20 and dict(out.dtypes)["zLoadDate"] == "timestamp"
    # the day outside the range kept its mixed files
    outside = mt.schema_drift_audit(spark, root, ["user_id"]).where(F.col("path").startswith("zPartKey=2024-06-03"))
    assert outside.select("type_name").distinct().count() == 2


def test_repair_refuses_to_publish_on_a_count_mismatch(spark, scratch, monkeypatch):
    root = f"{scratch}/drift2"
    _drift(spark, root)
    day1 = lambda: mt.schema_drift_audit(spark, root, ["user_id"]).where(F.col("path").startswith("zPartKey=2024-06-01"))
    before = sorted(day1().collect())
    short = spark.createDataFrame([("t0-0", "7", dt.date(2024, 6, 1))], "tracking_id string, user_id string, zPartKey date")
    monkeypatch.setattr(mt, "read_day_files_as", lambda *a, **k: (short, 0))
    with pytest.raises(RuntimeError):
        mt.repair_partition_types(spark, root, "2024-06-01", "2024-06-02", {"user_id": mt.to_string_type})
    assert sorted(day1().collect()) == before


def test_missing_partitions_of_a_table_without_data_files(spark, scratch):
    root = f"{scratch}/empty"
    files.touch(spark, f"{root}/_SUCCESS")
    files.touch(spark, f"{root}/zPartKey=2024-06-01/_SUCCESS")
    got = [r["missing_day"] for r in mt.missing_partitions(spark, root, "2024-06-01", "2024-06-03").collect()]
    assert sorted(got) == [dt.date(2024, 6, 1), dt.date(2024, 6, 2)]


def _drifted(spark, root):
    """Made-up days whose files disagree on the type of user_id."""
    days = [dt.date(2024, 6, d) for d in (1, 2, 3)]
    for kind, value in (("string", "7"), ("bigint", 8)):
        rows = [(f"{kind}{d.day}", value, "kept", d) for d in days]
        spark.createDataFrame(rows, f"tracking_id string, user_id {kind}, action string, zPartKey date") \
            .write.mode("append").partitionBy("zPartKey").parquet(root)


def test_type_repair_keeps_all_columns_and_days_outside_the_range(spark, scratch):
    root = f"{scratch}/t"
    _drifted(spark, root)
    got = mt.repair_partition_types(spark, root, "2024-06-01", "2024-06-03", {"user_id": mt.to_string_type})
    assert set(got.columns) == {"tracking_id", "user_id", "action", "zPartKey"}
    assert sorted((r.tracking_id, r.user_id, r.action) for r in got.collect()) == [
        ("bigint1", "8", "kept"), ("bigint2", "8", "kept"), ("string1", "7", "kept"), ("string2", "7", "kept")]
    assert spark.read.parquet(f"{root}/zPartKey=2024-06-03").select("tracking_id").count() == 2


@pytest.mark.parametrize("failing", [1, 2, 3, 4])
def test_a_failed_move_leaves_every_day_as_it_was(spark, scratch, monkeypatch, failing):
    root, calls, rename = f"{scratch}/t", [], files.rename
    _drifted(spark, root)

    def fail_once(session, src, dst):
        calls.append(src)
        if len(calls) == failing:
            raise OSError("storage is away")
        rename(session, src, dst)

    monkeypatch.setattr(files, "rename", fail_once)
    with pytest.raises(OSError):
        mt.repair_partition_types(spark, root, "2024-06-01", "2024-06-03", {"user_id": mt.to_string_type})
    for day in ("2024-06-01", "2024-06-02", "2024-06-03"):
        assert spark.read.parquet(f"{root}/zPartKey={day}").select("tracking_id").count() == 2
    assert spark.read.parquet(root).select("tracking_id").count() == 6


def test_erasing_users_rewrites_only_their_days(spark, scratch):
    root, day = f"{scratch}/t", lambda d: dt.date(2024, 2, d)
    rows = [("a", "u1", day(1)), ("b", "u2", day(1)), ("b", "u2", day(1)), ("c", None, day(1)), ("d", "u2", day(2)), ("e", "u3", day(3))]
    spark.createDataFrame(rows, "tracking_id string, user_id string, zPartKey date").write.partitionBy("zPartKey").parquet(root)
    untouched = files.list_dir(spark, f"{root}/zPartKey=2024-02-03")
    got = sorted(tuple(r) for r in mt.erase_users(spark, root, ["u2", "nobody"]).collect())
    assert got == [(day(1), 4, 2, True), (day(2), 1, 0, True), (day(3), 1, 1, False)]
    assert sorted(r.tracking_id for r in spark.read.parquet(root).collect()) == ["a", "c", "e"]
    assert files.list_dir(spark, f"{root}/zPartKey=2024-02-03") == untouched
    assert not any(r.rewritten for r in mt.erase_users(spark, root, ["u2"]).collect())


def test_inventory_lists_files_of_every_depth_in_tasks(spark, tmp_path):
    names = [f"{day:02d}/{hour:02d}/part.bin" for day in range(20) for hour in range(20)] + ["00/top.bin", "root folder.bin", "k/_p=1/x.bin"]
    for name in names + ["01/_SUCCESS", "_hidden/part.bin", "02/.part.crc"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * len(name))
    inventory = mt.file_inventory(spark, str(tmp_path))
    assert {(r.path, r.bytes, round(r.modified_time.timestamp(), 3)) for r in inventory.collect()} == {
        (name, len(name), round((tmp_path / name).stat().st_mtime_ns // 1000 / 1e6, 3)) for name in names}
    assert not inventory.inputFiles()  # the driver holds no list of them


def test_branches_hold_every_file_once(spark, tmp_path):
    names = [f"a/{day}/{hour}/part.bin" for day in range(8) for hour in range(40)] + ["a/3/own.bin"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x")
    branches = [branch.split(str(tmp_path) + "/")[1] for branch in files.branches(spark, str(tmp_path))]
    assert sorted(branches) == sorted(["a/3"] + [f"a/{day}/{hour}" for day in range(8) for hour in range(40) if day != 3])
