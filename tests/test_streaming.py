import datetime as dt

from tidemark.plans import activity as act
from tidemark.streaming import jobs

UTC = dt.timezone.utc
FEED = ("EventProcessedUtcTime timestamp, PartitionId int, EventEnqueuedUtcTime timestamp, "
        "IoTHub struct<MessageId:string,CorrelationId:string,ConnectionDeviceId:string,"
        "ConnectionDeviceGenerationId:string,EnqueuedTime:timestamp>, ObjectType string, type string, "
        "employee_id bigint, first_name string, last_name string, age int, salary double, PersonID bigint, "
        "FirstName string, LastName string, City string, height double")


def _feed_rows():
    t = dt.datetime(2024, 12, 1, tzinfo=UTC)
    hub = ("m", "c", "dev", "g", t)
    # made-up device messages: both entities, a device-info row, an unknown type, a replayed row
    e1 = (t, 0, t, hub, None, "entity1", 1, "Ann", "Lee", 30, 10.0, None, None, None, None, None)
    e2 = (t, 1, t, hub, None, "entity2", None, None, None, None, None, 7, "Bo", "Ng", "", 1.8)
    info = (t, 0, t, hub, "DeviceInfo", "entity1", 2, "X", "Y", 1, 1.0, None, None, None, None, None)
    other = (t, 0, t, hub, None, "entity3", None, None, None, None, None, None, None, None, None, None)
    return [e1, e1, e2, info, other]


def test_routing_survives_restarts_without_duplicates(spark, scratch):
    inbox = f"{scratch}/inbox"
    spark.createDataFrame(_feed_rows()[:3], FEED).write.parquet(f"{inbox}/a")
    sinks = {n: f"{scratch}/{n}" for n in jobs.DEVICE_ROUTES}
    schema = spark.createDataFrame([], FEED).schema
    for _ in range(2):
        jobs.route_device_feed(jobs.stream_files(spark, inbox, schema, recursiveFileLookup="true"), sinks, f"{scratch}/ck")
    spark.createDataFrame(_feed_rows()[3:], FEED).write.parquet(f"{inbox}/b")
    jobs.route_device_feed(jobs.stream_files(spark, inbox, schema, recursiveFileLookup="true"), sinks, f"{scratch}/ck")
    fields = {f.name: f.dataType.simpleString() for f in schema.fields}
    schemas = {n: ", ".join(f"`{c}` {fields[c]}" for c in cols) + ", batch_id bigint"
               for n, (_, cols) in jobs.DEVICE_ROUTES.items()}
    got = jobs.read_routes(spark, sinks, schemas).collect()
    assert sorted(r["route"] for r in got) == ["telemetry", "telemetry", "telemetry_p"]
    assert {r["City"] for r in got if r["route"] == "telemetry_p"} == {""}


def test_stream_first_visits_fold_to_the_batch_answer(spark, scratch):
    schema = "user_id string, device_ip string, activity_datetime timestamp, zPartKey date"
    rows = [("a", None, dt.datetime(2024, 1, d, tzinfo=UTC), dt.date(2024, 1, d)) for d in (5, 2, 9)]
    rows += [(None, "ip", dt.datetime(2024, 1, 3, tzinfo=UTC), dt.date(2024, 1, 3))]
    inbox = f"{scratch}/inbox"
    spark.createDataFrame(rows[:2], schema).write.parquet(f"{inbox}/1")
    ddl = spark.createDataFrame([], schema).schema
    jobs.stream_first_visits(jobs.stream_files(spark, inbox, ddl, recursiveFileLookup="true"), f"{scratch}/fv", f"{scratch}/ck")
    spark.createDataFrame(rows[2:] + rows[:1], schema).write.parquet(f"{inbox}/2")  # late and repeated rows
    jobs.stream_first_visits(jobs.stream_files(spark, inbox, ddl, recursiveFileLookup="true"), f"{scratch}/fv", f"{scratch}/ck")
    got = sorted(jobs.read_first_visits(spark, f"{scratch}/fv").collect())
    want = sorted(act.first_visits(act.identity_rows(spark.createDataFrame(rows, schema))).collect())
    assert got == want


def test_messages_hold_non_null_columns_as_json(spark):
    df = spark.createDataFrame([("t1", dt.datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=UTC), None, dt.date(2024, 1, 1))],
                               "tracking_id string, activity_datetime timestamp, user_id string, zPartKey date")
    m = jobs.message_value(df).collect()[0]
    assert m["key"] == "t1"
    assert m["value"] == '{"tracking_id":"t1","activity_datetime":"2024-01-01T00:00:00.123456Z","zPartKey":"2024-01-01"}'


def test_stream_to_bronze_resumes_without_loss_or_duplicates(spark, scratch):
    import json
    from tidemark.plans import ingest

    def captures(n0, n):
        # made-up capture rows: one event per message, bodies in the envelope format
        rows = []
        for i in range(n0, n0 + n):
            body = {"context": {"user": {"id": f"u{i % 3}"}}, "created": 1, "injested": 1719792000000 + i * 1000,
                    "type": "view", "uuid": f"id-{i}"}
            rows.append((i, str(i), dt.datetime(2024, 7, 1, tzinfo=UTC), 0, "capture/x.avro", json.dumps(body).encode()))
        return spark.createDataFrame(rows, "sequence_number bigint, hub_offset string, enqueued_time timestamp, "
                                           "hub_partition int, capture_path string, body binary")

    inbox, bronze, ck = f"{scratch}/inbox", f"{scratch}/bronze", f"{scratch}/ck"
    schema = captures(0, 1).schema
    captures(0, 5).write.parquet(f"{inbox}/a")
    jobs.stream_bronze(jobs.stream_files(spark, inbox, schema, recursiveFileLookup="true"), bronze, ck, "P")
    jobs.stream_bronze(jobs.stream_files(spark, inbox, schema, recursiveFileLookup="true"), bronze, ck, "P")
    captures(5, 4).write.parquet(f"{inbox}/b")
    jobs.stream_bronze(jobs.stream_files(spark, inbox, schema, recursiveFileLookup="true"), bronze, ck, "P")
    got = sorted(r["tracking_id"] for r in spark.read.parquet(bronze).collect())
    assert got == sorted(f"id-{i}" for i in range(9))
    want = ingest.flatten_captures(captures(0, 9), "P", "2025-01-01 00:00:00").drop("zLoadDate")
    cols = want.columns
    assert sorted(spark.read.parquet(bronze).select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_routes_read_empty_before_any_batch(spark, scratch):
    schema = spark.createDataFrame([], FEED).schema
    fields = {f.name: f.dataType.simpleString() for f in schema.fields}
    schemas = {n: ", ".join(f"`{c}` {fields[c]}" for c in cols) + ", batch_id bigint"
               for n, (_, cols) in jobs.DEVICE_ROUTES.items()}
    sinks = {n: f"{scratch}/never/{n}" for n in jobs.DEVICE_ROUTES}
    assert jobs.read_routes(spark, sinks, schemas).count() == 0


def test_tables_stream_alike_from_one_file_and_from_a_folder(spark, scratch, data_root):
    from tidemark.streaming import jobs
    rows = spark.read.parquet(f"{data_root}/sf0.001/activity.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/activity.parquet")
    expected = jobs.stream_publish_activity_job(spark, f"{data_root}/sf0.001")
    found = jobs.stream_publish_activity_job(spark, scratch)
    assert found.count() == rows.count() and found.exceptAll(expected).isEmpty()


LINES = "host string, captured_at timestamp, source string, line string"


def _snapshot_lines():
    """Made-up log lines of snapshots whose connections and processes repeat and partly miss each other."""
    out = []
    for n in range(12):
        host, at = f"h{n % 3}", dt.datetime(2024, 12, 1 + n // 3, tzinfo=UTC)
        out += [(host, at, "netstat", f"  TCP    10.0.0.{n % 3}:{port}   9.9.9.9:443   ESTABLISHED   {pid}")
                for port, pid in ((1, 5), (1, 6), (2, 7), (10 + n, 5))]
        out += [(host, at, "netstat", "  UDP    0.0.0.0:5   *:*   5"), (host, at, "netstat", "garbled")]
        out += [(host, at, "tasklist", f'"{image}","{pid}","Console","1","1,024 K"') for image, pid in (("zoom", 5), ("app", 5), ("xterm", 6))]
    return out + [(None, dt.datetime(2024, 11, 1, tzinfo=UTC), "netstat", "TCP 1.1.1.1:1 2.2.2.2:2 ESTABLISHED 5"),
                  (None, dt.datetime(2024, 11, 1, tzinfo=UTC), "tasklist", '"lost","5","Console","1","1 K"')]


def test_ledger_matches_lines_of_a_snapshot_from_different_batches(spark, scratch):
    import random

    from tidemark.plans import logs
    from tidemark.streaming import ledger
    rows = _snapshot_lines()
    random.Random(5).shuffle(rows)
    for n in range(4):  # four files, each with lines of most snapshots
        spark.createDataFrame(rows[n::4], LINES).coalesce(1).write.parquet(f"{scratch}/in/{n}")

    def run():
        stream = jobs.stream_files(spark, f"{scratch}/in", LINES, recursiveFileLookup="true", max_files_per_trigger=1)
        jobs.stream_ledger(stream, f"{scratch}/ledger", f"{scratch}/ck")
        return sorted(map(tuple, ledger.read_ledger(spark, f"{scratch}/ledger").collect()), key=repr)

    def whole(some):
        lines = spark.createDataFrame(some, LINES)
        found = logs.fold_ledger(logs.ledger_rows(logs.enrich_connections(logs.parse_connections(lines), logs.process_lines(lines))))
        return sorted(map(tuple, found.collect()), key=repr)

    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert run() == whole(rows)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider
    more = [("h0", dt.datetime(2024, 12, 1, tzinfo=UTC), "tasklist", '"aaa","7","Console","1","1 K"')]
    spark.createDataFrame(more, LINES).write.parquet(f"{scratch}/in/5")
    assert run() == whole(rows + more) == run()


def test_merged_table_ignores_replays_and_keeps_few_parts(spark, scratch):
    from tidemark.sources import parts
    table = f"{scratch}/table"
    total = {}
    for batch_id in range(9):
        rows = [(u, 1) for u in range(batch_id, batch_id + 5)]
        for u, n in rows:
            total[u] = total.get(u, 0) + n
        for _ in range(2):  # the second time is a replay
            parts.merge_batch(spark.createDataFrame(rows, "u long, n long"), batch_id, table, lambda df: df.groupBy("u").sum("n").toDF("u", "n"))
    version = parts.current_version(spark, table)
    assert version.number == 9 and len(version.parts) <= 3
    found = parts.read_merged(spark, table, "u long, n long", lambda df: df.groupBy("u").sum("n").toDF("u", "n"))
    assert {r.u: r.n for r in found.collect()} == total
    assert len(parts.unused_parts(spark, table)) > 0
    assert parts.read_merged(spark, f"{scratch}/none", "u long, n long", lambda df: df).count() == 0
    import pytest
    with pytest.raises(RuntimeError, match="another writer"):
        parts.commit_parts(spark, table, parts.Version(3), ())
