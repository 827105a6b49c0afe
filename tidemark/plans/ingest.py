"""Ingestion: event-hub capture rows -> decoded envelopes -> wide bronze activity rows.

Scale notes
-----------
* Each body is parsed once for the envelope and once for its context; both parses are
  built-in expressions inside whole-stage code generation (no Python, no RDD hop).
* The bronze table is day-partitioned by ``zPartKey``; writers use the REBALANCE hint so
  adaptive execution splits a heavy day over several tasks and files.
* The backfill replaces only the day partitions in its range (dynamic partition
  overwrite), so reruns are idempotent and other days are untouched. Late rows belong to
  their event day whatever capture folder they came from; ``plans.day_index`` keeps track of
  which files hold which days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import decode_envelope, parse_context, path
from tidemark.functions.expr import epoch_ms_to_timestamp, utc_date
from tidemark.operators.series import to_day
from tidemark.plans import activity as act
from tidemark.sources import io
from tidemark.sources.tables import read_table

DEFAULT_PIPELINE = "PLIN0004"

# Bronze columns taken from the event context: (column, context path).
BRONZE_CONTEXT_COLUMNS = [
    ("account_id", "account/id"),
    ("anonymous_id", "anonymous/id"),
    ("user_id", "user/id"),
    ("session_id", "session/id"),
    ("search_id", "search/id"),
    ("timetracking_id", "timetracking/id"),
    ("request_clientIP", "request/clientIP"),
    ("request_userAgent", "request/userAgent"),
    ("application_repo", "application/repo"),
    ("application_name", "application/name"),
    ("application_page", "application/page"),
    ("application_visibility", "application/visibility"),
    ("page_title", "page/title"),
    ("page_url", "page/url"),
    ("page_referrer", "page/referrer"),
]
BRONZE_TIMETRACKING_COLUMNS = [
    ("timetracking_created", "timetracking/created"),
    ("timetracking_name", "timetracking/name"),
    ("timetracking_timeSinceStart", "timetracking/timeSinceStart"),
]
BRONZE_COLUMNS = (["tracking_id", "activity_date", "activity_datetime", "type"]
                  + [c for c, _ in BRONZE_CONTEXT_COLUMNS] + ["page_element"]
                  + [c for c, _ in BRONZE_TIMETRACKING_COLUMNS]
                  + ["context", "zLoadDate", "zPipeline", "zPartKey"])

# Nine context fields of the single-user extract: (column, context path).
EXTRACT_COLUMNS = [
    ("element_tid", "element/tid"),
    ("user_id", "user/id"),
    ("portal_id", "portal/id"),
    ("anonymous_id", "anonymous/id"),
    ("repo", "application/repo"),
    ("experiment", "experiment/id"),
    ("variant", "variant/id"),
    ("client_ip", "request/clientIP"),
    ("user_agent", "request/userAgent"),
]

# Capture files live under .../<hub partition>/yyyy/MM/dd/HH/mm/ss.avro
CAPTURE_PATH_DATE = r"(\d{4})/(\d{2})/(\d{2})/\d{2}/\d{2}/\d{2}\.[A-Za-z0-9]+$"


def decode_captures(captures: DataFrame) -> DataFrame:
    """One row per capture row: sequence_number, hub_partition and the envelope fields."""
    env = decode_envelope(F.col("body")).alias("env")
    return captures.select("sequence_number", "hub_partition", env).select(
        "sequence_number", "hub_partition", "env.context", "env.created", "env.injested",
        "env.type", "env.uuid", "env.ok")


def flatten_events(decoded: DataFrame, pipeline: str, load_time) -> DataFrame:
    """Wide bronze rows from decoded envelopes with ``ok`` true."""
    ctx = parse_context(F.col("context"))
    ts = epoch_ms_to_timestamp(F.col("injested"))
    day = utc_date(ts)
    load = F.lit(load_time).cast("timestamp") if not isinstance(load_time, Column) else load_time
    return (decoded.where(F.col("ok"))
            .select(F.col("uuid"), F.col("type"), F.col("context"), ts.alias("activity_datetime"),
                    ctx.alias("ctx"))
            .select(
                F.col("uuid").alias("tracking_id"),
                utc_date(F.col("activity_datetime")).alias("activity_date"),
                "activity_datetime", "type",
                *[path(F.col("ctx"), p).alias(c) for c, p in BRONZE_CONTEXT_COLUMNS],
                F.coalesce(path(F.col("ctx"), "element/tid"), path(F.col("ctx"), "element_tid")).alias("page_element"),
                *[path(F.col("ctx"), p).alias(c) for c, p in BRONZE_TIMETRACKING_COLUMNS],
                "context",
                load.alias("zLoadDate"),
                F.lit(pipeline).alias("zPipeline"),
                utc_date(F.col("activity_datetime")).alias("zPartKey")))


def flatten_captures(captures: DataFrame, pipeline: str, load_time) -> DataFrame:
    return flatten_events(decode_captures(captures), pipeline, load_time)


def quarantine_rows(captures: DataFrame) -> DataFrame:
    """Capture rows whose body does not parse or whose time is impossible, by message position.

    The bronze table has the latter too, without a time.
    """
    e, injested = F.col("e"), F.col("e.injested")
    return (captures.select("sequence_number", "hub_partition", "capture_path", decode_envelope(F.col("body")).alias("e"))
            .where(~e["ok"] | (injested.isNotNull() & epoch_ms_to_timestamp(injested).isNull())).drop("e"))


def load_bronze(spark: SparkSession, captures: DataFrame, table_name: str, table_path: str,
                quarantine_path: str, pipeline: str, load_time) -> DataFrame:
    """Flatten every capture row into the bronze catalog table (partitioned by zPartKey)
    and set unparseable rows aside in a quarantine folder."""
    io.sink_table(flatten_captures(captures, pipeline, load_time), table_name, table_path,
                  mode="overwrite", partition_by=["zPartKey"])
    quarantine_rows(captures).write.mode("errorifexists").parquet(quarantine_path)
    return spark.table(table_name)


def clamp_range(start, end, as_of) -> tuple[dt.date, dt.date]:
    """Cut times from the bounds and move bounds later than ``as_of`` back to it."""
    a = to_day(as_of)
    return min(to_day(start), a), min(to_day(end), a)


def backfill_range(spark: SparkSession, captures: DataFrame, bronze_path: str, start, end, as_of,
                   pipeline: str, load_time) -> DataFrame:
    """Load the bronze rows of event days [start, end) (clamped to ``as_of``), replacing
    only those day partitions. Rerunning gives the same rows. Returns the bronze rows of
    the range after the run."""
    s, e = clamp_range(start, end, as_of)
    if e <= s:
        return spark.read.parquet(bronze_path).where(F.lit(False)) if _has_data(spark, bronze_path) \
            else flatten_captures(captures, pipeline, load_time).where(F.lit(False))
    rows = flatten_captures(captures, pipeline, load_time)
    return io.replace_days(rows, bronze_path, "zPartKey", s, e)


def _has_data(spark: SparkSession, p: str) -> bool:
    from tidemark.sources import files
    return files.exists(spark, p)


def capture_month_filter(year: int, month: int) -> Column:
    """Rows of capture files whose folder date lies in the given month. The plain
    substring test is pushed into the Parquet scan; the anchored pattern then checks
    the folder layout exactly."""
    return (F.col("capture_path").contains(f"/{year:04d}/{month:02d}/")
            & F.col("capture_path").rlike(rf"{year:04d}/{month:02d}/\d{{2}}/\d{{2}}/\d{{2}}/\d{{2}}\.[A-Za-z0-9]+$"))


def capture_to_parquet(captures: DataFrame, year: int, month: int, user: str, out_path: str | None = None) -> DataFrame:
    """One user's events from one month of capture folders with the event date and nine
    context fields; written as Parquet when ``out_path`` is given."""
    dec = decode_captures(captures.where(capture_month_filter(year, month))).where(F.col("ok"))
    ctx = parse_context(F.col("context"))
    out = (dec.select("context", "created", "injested", "type", "uuid", ctx.alias("ctx"))
           .select("context", "created", "injested", "type", "uuid",
                   utc_date(epoch_ms_to_timestamp(F.col("injested"))).alias("event_date"),
                   *[path(F.col("ctx"), p).alias(c) for c, p in EXTRACT_COLUMNS])
           .where(F.col("user_id") == F.lit(user)))
    if out_path is not None:
        out.write.mode("errorifexists").parquet(out_path)
    return out


def read_capture_month(spark: SparkSession, capture_root: str, year: int, month: int) -> DataFrame:
    """Capture rows of one month from Avro capture files laid out as
    ``<root>/<capture>/<namespace>/<hub>/<partition>/yyyy/MM/dd/HH/mm/ss.avro``. Only the
    folders of that month are listed and read. They are found by the glob, and the files in
    them by walking through each: a glob of all files would list every one in a task of its own."""
    glob = f"{capture_root.rstrip('/')}/*/*/*/*/{year:04d}/{month:02d}"
    rows = io.scan_avro(spark, glob, recursiveFileLookup="true", pathGlobFilter="*.avro")
    return rows.withColumn("capture_path", F.col("_metadata.file_path"))


def context_paths(captures: DataFrame) -> DataFrame:
    """Chosen context paths as JSON text, including keys with dots and spaces."""
    dec = decode_captures(captures).where(F.col("ok"))
    ctx = parse_context(F.col("context")).alias("ctx")
    return dec.select("sequence_number", "hub_partition", ctx).select(
        "sequence_number", "hub_partition",
        path(F.col("ctx"), "user/id").alias("user_id"),
        path(F.col("ctx"), "element/tid").alias("element_tid"),
        path(F.col("ctx"), "element_tid").alias("element_tid_flat"),
        path(F.col("ctx"), "page meta/load. ms").alias("load_ms"),
        path(F.col("ctx"), "page/title").alias("title"))


def distinct_captures(captures: DataFrame) -> DataFrame:
    """Each capture row once, however many copies there are. Copies collapse in each task
    before the shuffle."""
    return captures.select("sequence_number", "hub_offset", "enqueued_time", "hub_partition", "capture_path", "body").distinct()


def bronze_identities(bronze: DataFrame) -> DataFrame:
    """(date, user, anonymous) from bronze rows: the user id, else the client address."""
    return act.identity_rows(bronze, day=F.col("zPartKey"), user_col="user_id", fallback_col="request_clientIP")


# --------------------------------------------------------------------------- table jobs

LOAD_TIME = "2025-01-01 00:00:00"


def decode_capture_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_captures(read_table(spark, data_dir, "captures"))


def context_path_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return context_paths(read_table(spark, data_dir, "captures"))


def capture_to_parquet_job(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12,
                           user: str = "10000001") -> DataFrame:
    from tidemark.session import new_run_dir
    out = f"{new_run_dir(spark, 'capture_extract')}/extract"
    extract = capture_to_parquet(read_table(spark, data_dir, "captures"), year, month, user, out)
    return spark.read.schema(extract.schema).parquet(out)


def flatten_activity_bronze_job(spark: SparkSession, data_dir: str, pipeline: str = DEFAULT_PIPELINE,
                                load_time: str = LOAD_TIME) -> DataFrame:
    from tidemark.session import new_run_dir, pin_utc
    pin_utc(spark)
    run = new_run_dir(spark, "bronze")
    name = "bronze_activity_" + run.rsplit("/", 1)[-1]
    t = load_bronze(spark, read_table(spark, data_dir, "captures"), name, f"{run}/bronze",
                    f"{run}/quarantine", pipeline, load_time)
    return t.select(*BRONZE_COLUMNS)


def distinct_capture_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_captures(read_table(spark, data_dir, "captures"))


def capture_to_daily_summary_job(spark: SparkSession, data_dir: str, start: str = "2024-07-01",
                                 end: str = "2025-01-01") -> DataFrame:
    """Captures -> bronze table -> user-day table -> daily summary table."""
    from tidemark.session import new_run_dir, pin_utc
    pin_utc(spark)
    run = new_run_dir(spark, "capture_summary")
    captures = read_table(spark, data_dir, "captures")
    bronze = flatten_captures(captures, DEFAULT_PIPELINE, LOAD_TIME)
    io.sink_parquet(bronze, f"{run}/bronze", partition_by=["zPartKey"])
    stored = spark.read.schema(bronze.schema).parquet(f"{run}/bronze")
    user_days = act.user_days_from_identities(bronze_identities(stored)).persist()
    user_days.count()
    summary = act.daily_user_summary(spark, user_days, start, end).persist()
    act.run_concurrently(
        lambda: act.write_user_days(user_days, f"{run}/user_days"),
        lambda: act.write_summary(summary, f"{run}/daily_summary"))
    user_days.unpersist()
    return summary


# --------------------------------------------------------------------------- result SQL

def decode_sql(where: str = "TRUE") -> str:
    """DuckDB statement decoding the envelope of the capture rows matching ``where``."""
    return f"""
WITH b AS (SELECT sequence_number, hub_partition, decode(body) AS raw FROM captures WHERE {where}),
c AS (SELECT sequence_number, hub_partition, CASE WHEN json_valid(raw) THEN raw END AS s FROM b),
v AS (SELECT *, COALESCE(json_type(s) = 'OBJECT', false) AS ok FROM c)
SELECT sequence_number, hub_partition,
       CASE WHEN ok AND json_type(s, '$.context') = 'OBJECT' THEN CAST(json_extract(s, '$.context') AS VARCHAR) END AS context,
       CASE WHEN ok AND json_type(s, '$.created') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(s, '$.created') AS BIGINT) END AS created,
       CASE WHEN ok AND json_type(s, '$.injested') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(s, '$.injested') AS BIGINT) END AS injested,
       CASE WHEN ok AND json_type(s, '$.type') = 'VARCHAR' THEN json_extract_string(s, '$.type') END AS type,
       CASE WHEN ok AND json_type(s, '$.uuid') = 'VARCHAR' THEN json_extract_string(s, '$.uuid') END AS uuid,
       ok
FROM v
"""


DECODE_CAPTURE_ENVELOPE_SQL = decode_sql()

_DECODED = f"(SELECT * FROM ({DECODE_CAPTURE_ENVELOPE_SQL}) d WHERE ok)"


def _ctx(p: str) -> str:
    """DuckDB text of a context path (keys quoted, so dots and spaces are literal)."""
    keys = ".".join('"' + k + '"' for k in p.split("/"))
    return f"json_extract_string(context, '$.{keys}')"


CONTEXT_PATH_EXTRACT_SQL = f"""
SELECT sequence_number, hub_partition, {_ctx('user/id')} AS user_id, {_ctx('element/tid')} AS element_tid,
       {_ctx('element_tid')} AS element_tid_flat, {_ctx('page meta/load. ms')} AS load_ms,
       {_ctx('page/title')} AS title
FROM {_DECODED} d
"""


def _bronze_sql(pipeline: str, load_time: str) -> str:
    ts = "to_timestamp(floor(injested / 1000))"
    day = f"CAST({ts} AT TIME ZONE 'UTC' AS DATE)"
    cols = ",\n       ".join(f"{_ctx(p)} AS {c}" for c, p in BRONZE_CONTEXT_COLUMNS)
    tt = ",\n       ".join(f"{_ctx(p)} AS {c}" for c, p in BRONZE_TIMETRACKING_COLUMNS)
    return f"""
SELECT uuid AS tracking_id, {day} AS activity_date, {ts} AS activity_datetime, type,
       {cols},
       COALESCE({_ctx('element/tid')}, {_ctx('element_tid')}) AS page_element,
       {tt},
       context, CAST(TIMESTAMPTZ '{load_time}+00' AS TIMESTAMPTZ) AS zLoadDate, '{pipeline}' AS zPipeline,
       {day} AS zPartKey
FROM {_DECODED} d
"""


FLATTEN_ACTIVITY_BRONZE_SQL = _bronze_sql(DEFAULT_PIPELINE, LOAD_TIME)

BACKFILL_ACTIVITY_RANGE_SQL = f"""
SELECT tracking_id, activity_datetime, type, user_id, anonymous_id, request_clientIP, page_url, page_element,
       context, zPipeline, zLoadDate, zPartKey
FROM ({FLATTEN_ACTIVITY_BRONZE_SQL}) b
WHERE zPartKey >= DATE '2024-11-15' AND zPartKey < DATE '2024-12-31'
"""

CAPTURE_TO_PARQUET_SQL = f"""
SELECT * FROM (
SELECT context, created, injested, type, uuid,
       CAST(to_timestamp(floor(injested / 1000)) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       {", ".join(f"{_ctx(p)} AS {c}" for c, p in EXTRACT_COLUMNS)}
FROM ({decode_sql("regexp_matches(capture_path, '2024/12/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}[.][A-Za-z0-9]+$')")}) d
WHERE ok) x
WHERE user_id = '10000001'
"""

CAPTURE_USER_DAYS_SQL = f"""
SELECT zPartKey AS date, COALESCE(user_id, request_clientIP) AS "user",
       CAST(MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS anonymous
FROM ({FLATTEN_ACTIVITY_BRONZE_SQL}) b
WHERE zPartKey IS NOT NULL AND (user_id IS NOT NULL OR request_clientIP IS NOT NULL)
GROUP BY 1, 2
"""

CAPTURE_TO_DAILY_SUMMARY_SQL = act.summary_sql(act.lifecycle_sql(CAPTURE_USER_DAYS_SQL), "2024-07-01", "2025-01-01")

DISTINCT_CAPTURE_ROWS_SQL = """
SELECT DISTINCT sequence_number, hub_offset, enqueued_time, hub_partition, capture_path, body FROM captures
"""


# --------------------------------------------------------------------------- Delta publishing

DELTA_COLUMNS = ["tracking_id", "activity_datetime", "user_id", "action", "page_url", "page_element", "zPartKey"]


def publish_activity_delta(spark: SparkSession, activity: DataFrame, path: str) -> DataFrame:
    """Overwrite a Delta table with the activity feed, first without ``page_element``,
    then with every column, letting the schema grow; returns the current snapshot. Earlier
    versions stay readable with ``io.scan_delta(spark, path, version=n)``. Raises a clear
    error when the Delta connector is not installed."""
    rows = activity.select(*DELTA_COLUMNS)
    io.sink_delta(rows.drop("page_element"), path, mode="overwrite", merge_schema=True)
    io.sink_delta(rows, path, mode="overwrite", merge_schema=True)
    return io.scan_delta(spark, path).select(*DELTA_COLUMNS)


def activity_delta_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.session import new_run_dir
    return publish_activity_delta(spark, read_table(spark, data_dir, "activity"),
                                  f"{new_run_dir(spark, 'delta_publish')}/activity")
