import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.functions.envelope import decode_envelope
from tidemark.plans import ingest

# Bodies made up for the test: well-formed, edge-of-day, far-future, malformed and odd keys.
GOOD = {"context": {"user": {"id": "u1"}, "element_tid": "flat", "page meta": {"load. ms": 7},
                    "page": {"title": "Ação 学习"}},
        "created": 1719791999999, "injested": 1719791999999, "type": "pageview", "uuid": "id-1"}
FUTURE = {"context": {"element": {"tid": "el-1"}, "user": {"id": 42}}, "created": 1,
          "injested": 4102444800500, "type": "click", "uuid": "id-2"}
BODIES = [json.dumps(GOOD).encode(), json.dumps(FUTURE).encode(), b"", b'{"context":{"a":', b"[1,2]",
          b"null", b"{}", b'{"context":"text","created":"12","type":"t","uuid":"u"}']


def _captures(spark):
    rows = [(i, str(i), dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), 0,
             f"capture/hub/activity/0/2024/07/01/00/{i:02d}/00.avro", b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "sequence_number bigint, hub_offset string, enqueued_time timestamp, "
                                       "hub_partition int, capture_path string, body binary")


def test_envelope_flags_unparseable_bodies(spark):
    got = ingest.decode_captures(_captures(spark)).orderBy("sequence_number").collect()
    assert [r["ok"] for r in got] == [True, True, False, False, False, False, True, True]
    assert json.loads(got[0]["context"]) == GOOD["context"]
    assert got[0]["created"] == 1719791999999 and got[0]["type"] == "pageview"
    assert all(r["context"] is None and r["uuid"] is None for r in got[2:6])
    assert got[6]["context"] is None and got[6]["created"] is None
    # a member of the wrong kind is NULL; the rest of the envelope stays
    assert got[7]["context"] is None and got[7]["created"] is None and got[7]["uuid"] == "u"


def test_envelope_members_of_the_wrong_kind(spark):
    # made-up bodies
    bodies = {'{"type": 7, "uuid": {"a": 1}, "context": "{a"}': (None, None, None, None, True),
              '{"type": "7", "uuid": "-1", "created": 1.5, "context": {"a": "b"}}': ('{"a":"b"}', None, "7", "-1", True),
              '{"type": "a", "created": 5} x': (None, None, None, None, False),
              '{"type": "a"}}': (None, None, None, None, False),
              '{"type": "a"}, {"type": "b"}': (None, None, None, None, False),
              "{'type': 'a'}": (None, None, None, None, False),
              ' {"type": "a", "created": 5}\n': (None, 5, "a", None, True),
              '{"type": "a", "type": "b"}': (None, None, "b", None, True),
              "   ": (None, None, None, None, False)}
    got = (spark.createDataFrame([(b, b.encode()) for b in bodies], "text string, body binary")
           .select("text", decode_envelope(F.col("body")).alias("e")).select("text", "e.*").collect())
    assert {r.text: (r.context, r.created, r.type, r.uuid, r.ok) for r in got} == bodies


def test_bronze_rows_keep_day_edges_and_far_future_times(spark):
    rows = {r["tracking_id"]: r for r in ingest.flatten_captures(_captures(spark), "P", "2025-01-01 00:00:00").collect()}
    assert set(rows) == {"id-1", "id-2", None, "u"}
    r1 = rows["id-1"]
    assert r1["activity_datetime"] == dt.datetime(2024, 6, 30, 23, 59, 59) or \
        r1["activity_datetime"].replace(tzinfo=None) == dt.datetime(2024, 6, 30, 23, 59, 59)
    assert r1["zPartKey"] == dt.date(2024, 6, 30) and r1["page_element"] == "flat" and r1["page_title"] == "Ação 学习"
    r2 = rows["id-2"]
    assert r2["zPartKey"] == dt.date(2100, 1, 1) and r2["page_element"] == "el-1" and r2["user_id"] == "42"


def test_context_paths_with_dots_and_spaces(spark):
    got = ingest.context_paths(_captures(spark)).where(F.col("sequence_number") == 0).collect()[0]
    assert got["load_ms"] == "7" and got["element_tid_flat"] == "flat" and got["element_tid"] is None


def test_backfill_replaces_only_its_days_and_reruns_cleanly(spark, scratch):
    caps = _captures(spark)
    path = f"{scratch}/bronze"
    ingest.backfill_range(spark, caps, path, "2100-01-01", "2100-01-02", "2200-01-01", "P", "2025-01-01 00:00:00")
    first = ingest.backfill_range(spark, caps, path, "2024-06-30 10:00", "2024-07-05", "2200-01-01", "P",
                                  "2025-01-01 00:00:00").count()
    second = ingest.backfill_range(spark, caps, path, "2024-06-30", "2024-07-05", "2200-01-01", "P",
                                   "2025-01-01 00:00:00").count()
    assert first == second == 1
    assert spark.read.parquet(path).count() == 2  # the far-future day kept its row
    assert ingest.clamp_range("2024-01-05 13:00", "2024-03-01", "2024-02-01") == (dt.date(2024, 1, 5), dt.date(2024, 2, 1))


def test_distinct_captures_drops_exact_copies_only(spark):
    caps = _captures(spark)
    out = ingest.distinct_captures(caps.unionByName(caps.limit(3)))
    assert out.count() == caps.count()


def test_capture_month_reads_only_that_months_avro_folders(spark, scratch):
    from tidemark.sources.io import AVRO_FORMAT
    caps = _captures(spark).drop("capture_path")
    # made-up capture files: one in July, one in December
    caps.where("sequence_number < 4").coalesce(1).write.format(AVRO_FORMAT).save(f"{scratch}/s1")
    caps.where("sequence_number >= 4").coalesce(1).write.format(AVRO_FORMAT).save(f"{scratch}/s2")
    import glob
    import os
    for src, month in (("s1", "07"), ("s2", "12")):
        f = [p for p in glob.glob(f"{scratch}/{src}/*.avro")][0]
        dst = f"{scratch}/root/capture/hub/activity/0/2024/{month}/01/00/00/00.avro"
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        os.rename(f, dst)
    dec = ingest.read_capture_month(spark, f"{scratch}/root", 2024, 12)
    got = sorted(r["sequence_number"] for r in dec.collect())
    assert got == [4, 5, 6, 7]
    assert all("/2024/12/" in r["capture_path"] for r in dec.collect())


def test_capture_month_is_listed_without_a_task_for_each_file(spark, scratch):
    import os
    import shutil
    from tidemark.sources.io import AVRO_FORMAT
    _captures(spark).drop("capture_path").coalesce(1).write.format(AVRO_FORMAT).save(f"{scratch}/one")
    file = next(f"{scratch}/one/{name}" for name in os.listdir(f"{scratch}/one") if name.endswith(".avro"))
    for n in range(40):  # made-up capture files
        folder = f"{scratch}/root/capture/hub/activity/0/2024/12/01/{n // 10:02d}/{n % 10:02d}"
        os.makedirs(folder)
        shutil.copy(file, f"{folder}/00.avro")
    spark.sparkContext.setJobGroup(scratch, "listing")
    rows = ingest.read_capture_month(spark, f"{scratch}/root", 2024, 12)
    listing = spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)
    spark.sparkContext.setJobGroup("other", "other")
    assert list(listing) == []
    assert rows.count() == 40 * _captures(spark).count()


def test_delta_publish_fails_clearly_without_the_connector(spark, scratch):
    import pytest
    df = spark.createDataFrame([("t", None, "u", "view", "p", "e", dt.date(2024, 1, 1))],
                               "tracking_id string, activity_datetime timestamp, user_id string, action string, "
                               "page_url string, page_element string, zPartKey date")
    try:
        spark.read.format("delta")
        has_delta = spark._jvm.java.lang.Class.forName("io.delta.sql.DeltaSparkSessionExtension") is not None
    except Exception:
        has_delta = False
    if has_delta:
        out = ingest.publish_activity_delta(spark, df, f"{scratch}/d")
        assert out.count() == 1 and "page_element" in out.columns
    else:
        with pytest.raises(RuntimeError, match="Delta Lake connector is not installed"):
            ingest.publish_activity_delta(spark, df, f"{scratch}/d")


def test_backfill_clears_a_day_that_lost_its_rows(spark, scratch):
    import datetime as dt
    import json

    from tidemark.plans import ingest
    # made-up events of two days
    rows = [(i, "0", dt.datetime(2024, 11, i, 12), 0, "a/2024/11/01/00/00/00.avro",
             bytearray(json.dumps({"context": {}, "created": 0, "injested": int(dt.datetime(2024, 11, i, 12, tzinfo=dt.timezone.utc).timestamp() * 1000),
                                   "type": "t", "uuid": f"u{i}"}), "utf8")) for i in (1, 2)]
    schema = "sequence_number bigint, hub_offset string, enqueued_time timestamp, hub_partition int, capture_path string, body binary"

    def run(some):
        return [r.tracking_id for r in ingest.backfill_range(spark, spark.createDataFrame(some, schema), f"{scratch}/bronze", "2024-11-01", "2024-11-05",
                                                             "2025-01-01", "P", "2025-01-01 00:00:00").orderBy("tracking_id").collect()]
    assert run(rows) == ["u1", "u2"]
    assert run(rows[:1]) == ["u1"]


def test_numbers_keep_their_text(spark):
    # made-up context with numbers in every place, and texts that look like some
    context = r'{"user":{"id":1.10},"page":{"title":"a \" 1.10, 2.0}","url":[1e3,{"x":-0.50}]},"element_tid":"\\","session":{"id":1E+2},"n":12345678901234567890.10}'
    bodies = [f'{{"context":{context},"created":5,"injested":1.0,"type":"1.10","uuid":"u"}}', '{"type":"a","type":7,"created":1}',
              '{"created":01}', '{"created":1.}', f'{{"context":{{"user":{{"id":"\ue0005"}}}},"type":"t"}}', '{"type":"' + "x" * 200000 + '","created":-5}']
    rows = spark.createDataFrame([(i, 0, b.encode()) for i, b in enumerate(bodies)], "sequence_number long, hub_partition int, body binary")
    got = ingest.decode_captures(rows).orderBy("sequence_number").collect()
    assert got[0]["context"] == context and (got[0]["created"], got[0]["injested"], got[0]["type"]) == (5, None, "1.10")
    assert got[1]["type"] is None and got[1]["created"] == 1
    assert not got[2]["ok"] and not got[3]["ok"]
    assert got[5]["created"] == -5 and len(got[5]["type"]) == 200000
    flat = {r["tracking_id"]: r for r in ingest.flatten_captures(rows, "P", "2025-01-01").collect()}["u"]
    assert (flat["user_id"], flat["session_id"], flat["page_title"], flat["page_url"], flat["page_element"]) == (
        "1.10", "1E+2", 'a " 1.10, 2.0}', '[1e3,{"x":-0.50}]', "\\")


def test_an_impossible_time_stops_nothing(spark):
    from tidemark.plans import feed_health
    # made-up events: the time of one is in nanoseconds
    bodies = [{"context": {}, "injested": t, "type": "t", "uuid": str(t)} for t in (1719791999999, 1719791999999000000, -9223372036854775808)]
    at = dt.datetime(2024, 7, 5, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(i, str(i), at, 0, "x", json.dumps(b).encode()) for i, b in enumerate(bodies)],
                                 "sequence_number bigint, hub_offset string, enqueued_time timestamp, hub_partition int, capture_path string, body binary")
    assert [r.activity_datetime is None for r in ingest.flatten_captures(rows, "P", "2025-01-01").collect()] == [False, True, True]
    assert [r.sequence_number for r in ingest.quarantine_rows(rows).orderBy("sequence_number").collect()] == [1, 2]
    report = feed_health.delivery_report(rows).collect()
    assert [(r.messages, r.late) for r in report] == [(3, 2)]
