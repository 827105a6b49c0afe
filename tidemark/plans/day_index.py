"""Which stored files hold events of which day.

Late events lie in capture files of later days, so a backfill can't tell by a file's date what
it needs. The index is read from each file once, when it arrives; after that a backfill of some
days opens only the files that hold them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import decode_envelope
from tidemark.functions.expr import epoch_ms_to_timestamp, utc_date
from tidemark.plans import ingest
from tidemark.session import new_run_dir, pin_utc
from tidemark.sources import parts
from tidemark.sources.io import AVRO_FORMAT
from tidemark.sources.tables import read_table

INDEX_SCHEMA = "data_file string, capture_path string, event_day date, row_count bigint"


def event_days(captures: DataFrame) -> DataFrame:
    """(data_file, capture_path, event_day, row_count) of captures that were read from files."""
    injested = decode_envelope(F.col("body"))["injested"]
    return (captures.select(F.col("_metadata.file_path").alias("data_file"), "capture_path", utc_date(epoch_ms_to_timestamp(injested)).alias("event_day"))
            .groupBy("data_file", "capture_path", "event_day").agg(F.count(F.lit(1)).alias("row_count")))


def read_day_index(spark: SparkSession, index_dir: str) -> DataFrame:
    return parts.read_parts(spark, index_dir, parts.current_version(spark, index_dir).parts, INDEX_SCHEMA)


def _read_files(captures: DataFrame, names: list[str]) -> DataFrame:
    """Some of the files that captures were read from."""
    spark = captures.sparkSession
    if not names:
        return spark.createDataFrame([], captures.schema)
    fmt = AVRO_FORMAT if names[0].endswith(".avro") else "parquet"
    rows = spark.read.format(fmt).schema(captures.schema).load(names)
    return rows.withColumn("capture_path", F.col("_metadata.file_path")) if fmt == AVRO_FORMAT else rows


def update_day_index(captures: DataFrame, index_dir: str) -> DataFrame:
    """Add the files of captures that the index doesn't have yet, and return the whole index.

    Only those files are opened. The driver compares names of files, which it lists for any
    scan. Each update is one more part of the index; repeating it changes nothing.
    """
    spark = captures.sparkSession
    before = parts.current_version(spark, index_dir)
    known = {_plain(row.data_file) for row in read_day_index(spark, index_dir).select("data_file").distinct().toLocalIterator()}
    arrived = [name for name in captures.inputFiles() if _plain(name) not in known]
    if arrived:
        part = parts.write_part(event_days(_read_files(captures, arrived)), index_dir)
        parts.commit_parts(spark, index_dir, before, (*before.parts, part))
    return read_day_index(spark, index_dir)


def _plain(name: str) -> str:
    """Spark writes the address of a local file with one slash or with three."""
    return name.replace("file:///", "file:/")


def captures_of_days(captures: DataFrame, index: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The captures in those files that hold an event of the days [start, end)."""
    found = index.where((F.col("event_day") >= F.lit(start)) & (F.col("event_day") < F.lit(end))).select("data_file").distinct()
    return _read_files(captures, [row.data_file for row in found.toLocalIterator()])


def backfill_indexed(captures: DataFrame, index_dir: str, bronze_path: str, start, end, as_of, pipeline: str, load_time) -> DataFrame:
    """``ingest.backfill_range``, reading only the files that hold the days of the range."""
    index = update_day_index(captures, index_dir)
    needed = captures_of_days(captures, index, *ingest.clamp_range(start, end, as_of))
    return ingest.backfill_range(captures.sparkSession, needed, bronze_path, start, end, as_of, pipeline, load_time)


def capture_day_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all capture files; the second update finds nothing new."""
    captures, index_dir = read_table(spark, data_dir, "captures"), f"{new_run_dir(spark, 'day_index')}/index"
    for _ in range(2):
        index = update_day_index(captures, index_dir)
    return index.groupBy("capture_path", "event_day").agg(F.sum("row_count").alias("row_count"))


def backfill_activity_range_job(spark: SparkSession, data_dir: str, start: str = "2024-11-15 06:30:00",
                                end: str = "2025-02-01", as_of: str = "2024-12-31",
                                pipeline: str = ingest.DEFAULT_PIPELINE, load_time: str = ingest.LOAD_TIME) -> DataFrame:
    """Load October, then backfill [start, end) clamped to ``as_of`` twice; the second run
    must leave the same rows and October untouched."""
    pin_utc(spark)
    captures, run = read_table(spark, data_dir, "captures"), new_run_dir(spark, "backfill")
    for s, e in (("2024-10-01", "2024-11-01"), (start, end), (start, end)):
        out = backfill_indexed(captures, f"{run}/index", f"{run}/bronze", s, e, as_of, pipeline, load_time)
    return out.select("tracking_id", "activity_datetime", "type", "user_id", "anonymous_id", "request_clientIP",
                      "page_url", "page_element", "context", "zPipeline", "zLoadDate", "zPartKey")


CAPTURE_DAY_INDEX_SQL = """
WITH b AS (SELECT capture_path, decode(body) AS raw FROM captures),
j AS (SELECT capture_path, CASE WHEN json_valid(raw) THEN raw END AS s FROM b),
t AS (SELECT capture_path, CASE WHEN json_type(s) = 'OBJECT' AND json_type(s, '$.injested') IN ('BIGINT', 'UBIGINT')
                                THEN CAST(json_extract(s, '$.injested') AS BIGINT) END AS ms FROM j)
SELECT capture_path, CASE WHEN ms >= -62135596800000 AND ms < 253402300800000
                          THEN CAST(to_timestamp(floor(ms / 1000)) AT TIME ZONE 'UTC' AS DATE) END AS event_day, count(*) AS row_count
FROM t GROUP BY 1, 2
"""
