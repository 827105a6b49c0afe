"""Sources and sinks: Parquet, Avro, JSON, CSV, catalog tables and versioned tables.

Partitioned writers first cluster rows by their partition columns (see
``cluster_for_write``): raw event tables use the REBALANCE hint, so adaptive execution can
split a hot day across several tasks; derived tables with bounded partitions hash by the
partition columns. File size is capped with ``maxRecordsPerFile``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources import files

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
DEFAULT_MAX_RECORDS_PER_FILE = 5_000_000


def scan_parquet(spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None,
                 base_path: str | None = None, merge_schema: bool = False) -> DataFrame:
    """Read Parquet files, folders or globs. ``base_path`` keeps partition columns when
    only some partition folders are named; ``merge_schema`` unions the files' columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


def scan_avro(spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str) -> DataFrame:
    """Read Avro files (capture folders), by the built-in Avro file format class."""
    reader = spark.read.format(AVRO_FORMAT).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
             header: bool = False, **options: str) -> DataFrame:
    """Delimited text with a declared schema (no inference pass over the data)."""
    return spark.read.schema(schema).options(sep=sep, header=str(header).lower(), **options).csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def scan_delta(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Current (or a given) snapshot of a Delta table; raises clearly when Delta is absent."""
    reader = spark.read.format("delta")
    if version is not None:
        reader = reader.option("versionAsOf", version)
    try:
        return reader.load(path)
    except Exception as exc:  # the data source lookup fails at load time
        raise RuntimeError("the Delta Lake connector is not installed in this Spark session") from exc


def cluster_for_write(df: DataFrame, partition_by: Sequence[str], clustering: str = "rebalance") -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    ``rebalance``: adaptive execution splits heavy partitions over several tasks and merges
    light ones; right for raw event tables, where one day can hold a third of the rows.
    ``hash``: hash-partition by the partition columns over the session's shuffle
    partitions, one writer task per group of partition values; right for derived tables
    whose rows per partition are bounded by construction (one row per user and day, one
    row per day), where it keeps many small partitions written in parallel.
    ``none``: the rows are grouped already.
    """
    if not partition_by or clustering == "none":
        return df
    if clustering == "hash":
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(n, *partition_by)
    if clustering == "rebalance":
        return df.hint("rebalance", *partition_by)
    raise ValueError(f"unknown clustering {clustering!r}")


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                 partition_by: Sequence[str] = (), codec: str = "snappy",
                 dynamic: bool = False, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
                 clustering: str = "rebalance") -> None:
    """Write Parquet. With ``dynamic`` and mode overwrite, only partitions present in ``df``
    are replaced; other partitions of the folder keep their files."""
    out = cluster_for_write(df, partition_by, clustering)
    w = (out.write.mode(mode).option("compression", codec)
         .option("maxRecordsPerFile", max_records_per_file))
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], codec: str = "snappy",
                         clustering: str = "rebalance") -> None:
    """Replace only the partitions present in ``df``."""
    sink_parquet(df, path, mode="overwrite", partition_by=partition_by, codec=codec, dynamic=True,
                 clustering=clustering)


def replace_days(df: DataFrame, path: str, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Make the stored days [start, end) those of ``df``, and return them.

    Other days stay. A stored day of the range that ``df`` lacks becomes empty. The rows are
    computed once: they are staged under the table, and the days taken from there.
    """
    spark = df.sparkSession
    in_range = (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))
    staged = f"{path}/_staging/{uuid.uuid4().hex}"
    df.where(in_range).write.parquet(staged)
    rows = spark.read.schema(df.schema).parquet(staged)
    found = {str(day) for day, in rows.select(column).distinct().collect()}  # one per day of the range at most
    overwrite_partitions(rows, path, [column])
    nothing = spark.createDataFrame([], df.drop(column).schema)
    for folder in files.list_dir(spark, path):
        name, _, day = folder.path.rsplit("/", 1)[-1].partition("=")
        # dynamic overwriting leaves a day without new rows as it was
        if name == column and str(start) <= day < str(end) and day not in found:
            nothing.write.mode("overwrite").parquet(f"{path}/{column}={day}")
    files.remove_own(spark, staged)
    return spark.read.schema(df.schema).parquet(path).where(in_range).select(*df.columns)


def sink_table(df: DataFrame, name: str, path: str, mode: str = "overwrite",
               partition_by: Sequence[str] = ()) -> None:
    """Write data and register it as an external catalog table at ``path``."""
    out = df.hint("rebalance", *partition_by) if partition_by else df
    w = out.write.mode(mode).format("parquet").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def sink_delta(df: DataFrame, path: str, mode: str = "overwrite", merge_schema: bool = True) -> None:
    """Write a Delta table, allowing new columns; raises clearly when Delta is absent."""
    try:
        df.write.format("delta").mode(mode).option("mergeSchema", str(merge_schema).lower()).save(path)
    except Exception as exc:
        if "delta" in str(exc).lower() and ("not found" in str(exc).lower() or "DATA_SOURCE_NOT_FOUND" in str(exc)):
            raise RuntimeError("the Delta Lake connector is not installed in this Spark session") from exc
        raise


def sink_csv_report(df: DataFrame, path: str, single_file: bool = False, sep: str = ",",
                    mode: str = "overwrite") -> None:
    """CSV with a header. ``single_file`` is for small reports only: it funnels every row
    through one task."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", "true").option("sep", sep).csv(path)


def external_table(spark: SparkSession, name: str, location: str, schema_ddl: str,
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Define a Parquet table over existing files, only if missing, and register the
    partitions already on storage. Files are never moved or rewritten."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING PARQUET{parts} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def catalog_inventory(spark: SparkSession, database: str) -> DataFrame:
    """External tables of a database with provider and location (catalog metadata only)."""
    rows = []
    for t in spark.catalog.listTables(database):
        if (t.tableType or "").upper() != "EXTERNAL":
            continue
        info = {r["col_name"]: r["data_type"] for r in
                spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{t.name}").collect()}
        rows.append((database, t.name, info.get("Provider"), info.get("Location")))
    return spark.createDataFrame(
        rows, "database string, table_name string, format string, location string")


def inline_table(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """A typed table from literal rows (lookup lists, parameters)."""
    return spark.createDataFrame(rows, schema)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")


def create_table(spark: SparkSession, name: str, schema_ddl: str, partition_by: Sequence[str] = (),
                 location: str | None = None) -> None:
    """Create a Parquet table only if missing (external when ``location`` is given)."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING PARQUET{parts}{loc}")


def insert_rows(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or overwrite) rows into an existing table, matching columns by position."""
    df.write.insertInto(table, overwrite=overwrite)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_database(spark: SparkSession, name: str, cascade: bool = False) -> None:
    spark.sql(f"DROP DATABASE IF EXISTS {name}{' CASCADE' if cascade else ''}")


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str, **args) -> DataFrame:
    """Expose a DataFrame to SQL under ``name`` and run ``sql`` (named parameters allowed)."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)


# ---------------------------------------------------------------------------------------
# Versioned tables: each commit writes a complete new version folder through a staging
# area, so readers never see a half-written table and a failed write leaves the current
# version intact. One writer at a time.
# ---------------------------------------------------------------------------------------

def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for e in files.list_dir(spark, table_dir):
        base = e.path.rstrip("/").rsplit("/", 1)[-1]
        if e.is_dir and base.startswith("v=") and base[2:].isdigit():
            out.append(int(base[2:]))
    return sorted(out)


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    vs = _versions(spark, table_dir)
    return f"{table_dir}/v={vs[-1]:08d}" if vs else None


def read_versioned(spark: SparkSession, table_dir: str, schema: StructType | str) -> DataFrame:
    """The current version, or an empty table of ``schema`` when nothing is committed."""
    p = current_version_path(spark, table_dir)
    if p is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(p)


def commit_version(spark: SparkSession, df: DataFrame, table_dir: str,
                   expected_rows: int | None = None) -> str:
    """Write ``df`` as the next version of ``table_dir``; verify the row count if given."""
    vs = _versions(spark, table_dir)
    nxt = (vs[-1] + 1) if vs else 1
    staging = f"{table_dir}/_staging/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    if expected_rows is not None:
        got = spark.read.parquet(staging).count()
        if got != expected_rows:
            files.remove_own(spark, staging)
            raise RuntimeError(f"staged version has {got} rows, expected {expected_rows}")
    final = f"{table_dir}/v={nxt:08d}"
    files.rename(spark, staging, final)
    return final
