"""Structured Streaming jobs: device-feed routing, CSV ingest, capture-to-bronze, the
first-visit table, the connection ledger and message publishing.

Every query keeps a checkpoint, so a restart resumes after the last committed batch.
Sinks are made idempotent per batch: stored tables record the last batch that they merged,
and routed feeds put each batch under its own ``batch_id=N`` folder with overwrite, so a batch
retried after a failure adds nothing. The plain file sink is exactly-once through its
metadata log. All jobs run with ``availableNow`` by default: process what has arrived,
then stop; schedule them, or pass another trigger, to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans import activity as act
from tidemark.plans import ingest
from tidemark.sources import parts
from tidemark.streaming import ledger

DEVICE_ROUTES = {
    "telemetry": ("entity1", ["EventProcessedUtcTime", "PartitionId", "EventEnqueuedUtcTime", "IoTHub",
                              "employee_id", "first_name", "last_name", "age", "salary"]),
    "telemetry_p": ("entity2", ["PartitionId", "EventEnqueuedUtcTime", "PersonID", "FirstName", "LastName",
                                "City", "height"]),
}
ROUTED_COLUMNS = ["EventProcessedUtcTime", "PartitionId", "EventEnqueuedUtcTime", "employee_id", "first_name",
                  "last_name", "age", "salary", "PersonID", "FirstName", "LastName", "City", "height"]


# --------------------------------------------------------------------------- sources

def stream_files(spark: SparkSession, folder: str, schema, fmt: str = "parquet", glob: str | None = None,
                 max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Files arriving in ``folder`` as a stream, read with a declared schema."""
    r = spark.readStream.format(fmt).schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.options(**options).load(folder)


def stream_csv(spark: SparkSession, folder: str, schema: str = "name string, value int", sep: str = ";") -> DataFrame:
    """Delimited text files arriving in ``folder``, no header, declared schema."""
    return stream_files(spark, folder, schema, fmt="csv", sep=sep, header="false")


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines pushed to a socket (one ``value`` column). Connects when started."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def _run(writer, trigger: dict | None) -> StreamingQuery:
    t = trigger or {"availableNow": True}
    q = writer.trigger(**t).start()
    if t.get("availableNow") or t.get("once"):
        q.awaitTermination()
    return q


# --------------------------------------------------------------------------- device feed

def route_device_feed(stream: DataFrame, sinks: dict[str, str], checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep telemetry rows (NULL ObjectType) and send each entity type to its own sink with
    its own columns; other types are dropped. Each batch is persisted once and written to
    every route under its batch id."""
    def route(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("ObjectType").isNull()).persist()
        try:
            for name, (etype, cols) in DEVICE_ROUTES.items():
                (kept.where(F.col("type") == etype).select(*cols)
                 .write.mode("overwrite").parquet(f"{sinks[name]}/batch_id={batch_id}"))
        finally:
            kept.unpersist()

    return _run(stream.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint), trigger)


def read_routes(spark: SparkSession, sinks: dict[str, str], schemas: dict[str, str]) -> DataFrame:
    """All routed rows as one table: the route name, then the routed columns (NULL where
    a route does not carry a column)."""
    from tidemark.sources import files
    out = None
    for name in DEVICE_ROUTES:
        if files.exists(spark, sinks[name]):
            df = spark.read.schema(schemas[name]).parquet(sinks[name]).drop("batch_id")
        else:  # no batch has run yet
            df = spark.createDataFrame([], schemas[name]).drop("batch_id")
        df = df.select(F.lit(name).alias("route"),
                       *[(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in ROUTED_COLUMNS])
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


# --------------------------------------------------------------------------- captures

def stream_bronze(stream: DataFrame, bronze_path: str, checkpoint: str, pipeline: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Flatten capture rows as they arrive and append them to the bronze folder,
    partitioned by zPartKey; zLoadDate is the batch's processing time."""
    rows = ingest.flatten_captures(stream, pipeline, F.current_timestamp())
    w = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("zPartKey").option("path", bronze_path))
    return _run(w, trigger)


# --------------------------------------------------------------------------- first visits

def fold_first_visits(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user").agg(F.min("firstdate").alias("firstdate"), F.max("anonymous").alias("anonymous"))


def stream_first_visits(stream: DataFrame, table_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch into the stored first-visit table under its batch id, so a
    replayed batch changes nothing."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        parts.merge_batch(act.first_visits(act.identity_rows(batch)), batch_id, table_dir, fold_first_visits)

    return _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger)


def read_first_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    return parts.read_merged(spark, table_dir, act.FIRST_VISIT_SCHEMA, fold_first_visits)


# --------------------------------------------------------------------------- ledger

def stream_ledger(stream: DataFrame, ledger_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the stored ledger current with every micro-batch of collected lines, however the
    lines of a snapshot are spread over batches."""
    with ledger.keyed_state(stream.sparkSession):
        return _run(ledger.match_snapshots(stream).writeStream.outputMode("update")
                    .foreachBatch(lambda batch, batch_id: ledger.merge_sightings(batch, batch_id, ledger_dir))
                    .option("checkpointLocation", checkpoint), trigger)


# --------------------------------------------------------------------------- gateways

GATEWAY_MESSAGE_SCHEMA = "gateway string, hour timestamp, message string, last_message timestamp"


def stream_gateway_messages(stream: DataFrame, messages_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge the distinct messages of each micro-batch, with their gateway and hour, into a stored table."""
    rows = stream.where("ObjectType is null and IoTHub.ConnectionDeviceId is not null and IoTHub.MessageId is not null")
    at = F.col("EventEnqueuedUtcTime")
    messages = rows.select(F.col("IoTHub.ConnectionDeviceId").alias("gateway"), F.date_trunc("hour", at).alias("hour"),
                           F.col("IoTHub.MessageId").alias("message"), at.alias("last_message"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        parts.merge_batch(batch, batch_id, messages_dir, fold_gateway_messages)

    return _run(messages.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint), trigger)


def fold_gateway_messages(rows: DataFrame) -> DataFrame:
    return rows.groupBy("gateway", "hour", "message").agg(F.max("last_message").alias("last_message"))


def read_gateway_hours(spark: SparkSession, messages_dir: str) -> DataFrame:
    """Messages per gateway and hour; one that several batches hold counts once."""
    return (parts.read_merged(spark, messages_dir, GATEWAY_MESSAGE_SCHEMA, fold_gateway_messages)
            .groupBy("gateway", "hour").agg(F.count(F.lit(1)).alias("messages"), F.max("last_message").alias("last_message")))


# --------------------------------------------------------------------------- publishing

def message_value(df: DataFrame) -> DataFrame:
    """(key, value) messages: the event id and a JSON object of the row's non-NULL
    columns, timestamps in ISO-8601 with microseconds."""
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd",
            "ignoreNullFields": "true"}
    return df.select(F.col("tracking_id").alias("key"), F.to_json(F.struct(*df.columns), opts).alias("value"))


def kafka_available(spark: SparkSession) -> bool:
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def stream_publish(stream: DataFrame, checkpoint: str, sink_path: str | None = None,
                   kafka_options: dict[str, str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish rows as UTF-8 JSON messages keyed by event id: to Kafka when its connector
    is installed and options are given, else to a file sink at ``sink_path``."""
    msgs = message_value(stream)
    if kafka_options and kafka_available(stream.sparkSession):
        w = (msgs.select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
             .writeStream.format("kafka").options(**kafka_options))
    else:
        if sink_path is None:
            raise RuntimeError("no Kafka connector installed and no file sink path given")
        w = msgs.writeStream.format("parquet").option("path", sink_path)
    return _run(w.option("checkpointLocation", checkpoint), trigger)


# --------------------------------------------------------------------------- table jobs

def _schema_of(spark: SparkSession, data_dir: str, table: str):
    from tidemark.sources.tables import read_table
    return read_table(spark, data_dir, table).schema


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table as a stream: its part files, or the single file that holds it."""
    from tidemark.sources import files
    from tidemark.sources.tables import table_path
    path, schema = table_path(data_dir, table), _schema_of(spark, data_dir, table)
    if files.is_dir(spark, path):
        return stream_files(spark, path, schema)
    return stream_files(spark, data_dir, schema, glob=f"{table}.parquet")


def device_feed_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.session import new_run_dir
    run = new_run_dir(spark, "device_routing")
    schema = _schema_of(spark, data_dir, "device_feed")
    sinks = {name: f"{run}/{name}" for name in DEVICE_ROUTES}
    for _ in range(2):  # a restart from the checkpoint must add nothing
        route_device_feed(stream_table(spark, data_dir, "device_feed"), sinks, f"{run}/_checkpoint")
    fields = {f.name: f.dataType.simpleString() for f in schema.fields}
    schemas = {n: ", ".join(f"`{c}` {fields[c]}" for c in cols) + ", batch_id bigint"
               for n, (_, cols) in DEVICE_ROUTES.items()}
    return read_routes(spark, sinks, schemas)


def stream_capture_to_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.session import new_run_dir, pin_utc
    pin_utc(spark)
    run = new_run_dir(spark, "stream_bronze")
    schema = _schema_of(spark, data_dir, "captures")
    for _ in range(2):
        stream_bronze(stream_table(spark, data_dir, "captures"), f"{run}/bronze",
                      f"{run}/_checkpoint", ingest.DEFAULT_PIPELINE)
    bronze_schema = ingest.flatten_captures(spark.createDataFrame([], schema), ingest.DEFAULT_PIPELINE,
                                            F.current_timestamp()).schema
    return spark.read.schema(bronze_schema).parquet(f"{run}/bronze").select(
        "tracking_id", "activity_datetime", "type", "user_id", "anonymous_id", "request_clientIP", "page_url",
        "context", "zPipeline", "zLoadDate", "zPartKey")


def stream_first_visit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.session import new_run_dir
    run = new_run_dir(spark, "stream_first_visit")
    for _ in range(2):
        stream_first_visits(stream_table(spark, data_dir, "activity"),
                            f"{run}/first_visit", f"{run}/_checkpoint")
    return read_first_visits(spark, f"{run}/first_visit")


def stream_gateway_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.session import new_run_dir, pin_utc
    pin_utc(spark)
    run = new_run_dir(spark, "gateway_hours")
    for _ in range(2):
        stream_gateway_messages(stream_table(spark, data_dir, "device_feed"), f"{run}/messages", f"{run}/_checkpoint")
    return read_gateway_hours(spark, f"{run}/messages")


def stream_connection_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.session import new_run_dir
    run = new_run_dir(spark, "stream_ledger")
    for _ in range(2):
        stream_ledger(stream_table(spark, data_dir, "collector_lines"), f"{run}/ledger", f"{run}/_checkpoint")
    return ledger.read_ledger(spark, f"{run}/ledger")


def stream_publish_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.session import new_run_dir, pin_utc
    pin_utc(spark)
    run = new_run_dir(spark, "publish")
    for _ in range(2):
        stream_publish(stream_table(spark, data_dir, "activity"), f"{run}/_checkpoint",
                       sink_path=f"{run}/messages")
    return spark.read.schema("key string, value string").parquet(f"{run}/messages").select("key", "value")


# --------------------------------------------------------------------------- result SQL

DEVICE_FEED_ROUTING_SQL = """
SELECT 'telemetry' AS route, EventProcessedUtcTime, PartitionId, EventEnqueuedUtcTime, employee_id, first_name,
       last_name, age, salary, CAST(NULL AS BIGINT) AS PersonID, CAST(NULL AS VARCHAR) AS FirstName,
       CAST(NULL AS VARCHAR) AS LastName, CAST(NULL AS VARCHAR) AS City, CAST(NULL AS DOUBLE) AS height
FROM device_feed WHERE ObjectType IS NULL AND type = 'entity1'
UNION ALL
SELECT 'telemetry_p', NULL, PartitionId, EventEnqueuedUtcTime, NULL, NULL, NULL, NULL, NULL,
       PersonID, FirstName, LastName, City, height
FROM device_feed WHERE ObjectType IS NULL AND type = 'entity2'
"""

GATEWAY_HOURS_SQL = """
SELECT IoTHub.ConnectionDeviceId AS gateway, date_trunc('hour', EventEnqueuedUtcTime) AS hour,
       count(DISTINCT IoTHub.MessageId) AS messages, max(EventEnqueuedUtcTime) AS last_message
FROM device_feed
WHERE ObjectType IS NULL AND IoTHub.ConnectionDeviceId IS NOT NULL AND IoTHub.MessageId IS NOT NULL GROUP BY 1, 2
"""
