"""Lake maintenance: compaction, file inventories, schema-drift audits, type repairs,
missing-partition reports, schema-merging reads and external table registration.

Safety: rewrites never touch the source until the new data is staged and verified.
Compaction writes a separate copy; repairs stage rewritten days, compare row counts with
the source files' footers, and only then swap day folders, keeping the replaced folders
under a hidden ``_replaced`` folder instead of deleting them. One writer per table.

Scale: file inventories walk through folders in tasks; the files of partitioned tables are
listed by Spark's ``binaryFile`` source without content. Parquet footers are read on executors (``mapInPandas``), and
mixed-schema data is scanned once per distinct footer schema, not once per file.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.operators.series import date_spine, to_day
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources import files, io

# Parquet (Arrow) types as Spark's simple type names.
_ARROW_TO_SPARK = {"string": "string", "large_string": "string", "date32[day]": "date", "int64": "bigint",
                   "int32": "int", "int16": "smallint", "int8": "tinyint", "double": "double", "float": "float",
                   "bool": "boolean", "binary": "binary"}


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI Spark reports for files under it."""
    fs, p = files._fs(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def relative_to(root_uri: str, path_col: Column) -> Column:
    """A file URI column made relative to ``root_uri``."""
    prefix = root_uri + "/"
    return F.when(path_col.startswith(prefix), F.substring(path_col, len(prefix) + 1, 1 << 30)).otherwise(path_col)


# --------------------------------------------------------------------------- inventories

def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Data files under ``root`` (any depth) with relative path, size and modification
    time. Hidden and marker files (names starting with '_' or '.') are not listed.

    Tasks walk through the folders, so no list of files is held on the driver. On storage that
    they can't open, Spark's own reader lists the files."""
    top, folders = qualified(spark, root), files.branches(spark, root)
    try:
        files.storage_of(top)
    except ValueError:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders or root)
        return listing.select(relative_to(top, F.col("path")).alias("path"), F.col("length").alias("bytes"),
                              F.col("modificationTime").alias("modified_time"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in itertools.chain.from_iterable(batch.column("folder").to_pylist() for batch in batches):
            storage, start = files.storage_of(folder)
            found = [(f"{folder}{info.path[len(start):]}"[len(top) + 1:], info) for info in storage.get_file_info(fs.FileSelector(start, recursive=True)) if info.is_file]
            found = [(path, info) for path, info in found if not any(map(files.is_hidden, path.split("/")))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path for path, _ in found], pa.string()), pa.array([info.size for _, info in found], pa.int64()),
                 pa.array([info.mtime_ns // 1000 for _, info in found], pa.timestamp("us", "UTC"))],
                names=["path", "bytes", "modified_time"])

    return spark.createDataFrame([(folder,) for folder in folders], "folder string").mapInArrow(walk, "path string, bytes long, modified_time timestamp")


def with_file_metadata(df: DataFrame, root_uri: str | None = None) -> DataFrame:
    """Tag each row with its source file (relative to ``root_uri`` when given) and that
    file's modification time."""
    p = F.col("_metadata.file_path")
    return df.select("*", (relative_to(root_uri, p) if root_uri else p).alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("file_modified"))


def partition_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files of a partitioned folder with their partition columns, path and size."""
    return spark.read.format("binaryFile").load(root).drop("content")


# --------------------------------------------------------------------------- footers

def _spark_type_name(arrow_type) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "timestamp" if arrow_type.tz is not None else "timestamp_ntz"
    if pa.types.is_decimal(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    return _ARROW_TO_SPARK.get(str(arrow_type), str(arrow_type))


def read_footer(uri: str):
    """The metadata of a Parquet file, through the storage system that its path names."""
    storage, path = files.storage_of(uri)
    return pq.read_metadata(path, filesystem=storage)


def footer_types(spark: SparkSession, file_paths: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(path, column_name, type_name, num_rows) for each file URI in ``file_paths.path``
    and each chosen column; the footers are read on executors. ``type_name`` is NULL when
    a file lacks the column."""
    cols = list(columns)

    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for uri in b["path"]:
                meta = read_footer(uri)
                schema = meta.schema.to_arrow_schema()
                # INT96 is Spark's legacy encoding of (time-zone aware) timestamps.
                int96 = {meta.schema.column(i).path for i in range(meta.num_columns)
                         if meta.schema.column(i).physical_type == "INT96"}
                names = set(schema.names)
                for c in cols:
                    if c not in names:
                        t = None
                    elif c in int96:
                        t = "timestamp"
                    else:
                        t = _spark_type_name(schema.field(c).type)
                    out.append((uri, c, t, meta.num_rows))
            yield pd.DataFrame(out, columns=["path", "column_name", "type_name", "num_rows"])

    return file_paths.select("path").mapInPandas(
        read_footers, "path string, column_name string, type_name string, num_rows bigint")


def schema_drift_audit(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Stored type of each chosen column in every data file of a partitioned table."""
    listing = partition_files(spark, root).select("path")
    types = footer_types(spark, listing, columns)
    return types.select(relative_to(qualified(spark, root), F.col("path")).alias("path"), "column_name", "type_name")


def _schema_groups(spark: SparkSession, root: str, day_filter: Column, part_col: str,
                   columns: Sequence[str]) -> list[tuple[tuple, list[str], int]]:
    """Files of the chosen partitions grouped by the stored types of ``columns``:
    [(types, file URIs, rows)]. Only file names and counts reach the driver."""
    listing = partition_files(spark, root).where(day_filter).select("path", part_col)
    types = footer_types(spark, listing, columns)
    per_file = (types.groupBy("path", "num_rows")
                .agg(F.sort_array(F.collect_list(F.struct("column_name", "type_name"))).alias("sig")))
    groups: dict[tuple, tuple[list[str], int]] = {}
    for r in per_file.collect():
        sig = tuple((s["column_name"], s["type_name"]) for s in r["sig"])
        paths, n = groups.get(sig, ([], 0))
        paths.append(r["path"])
        groups[sig] = (paths, n + int(r["num_rows"]))
    return [(sig, paths, n) for sig, (paths, n) in groups.items()]


def as_text(c: Column, type_name: str | None) -> Column:
    """A stored value as text: dates yyyy-MM-dd, timestamps in UTC without trailing zero
    fractions, integers as digits, doubles in Spark's shortest round-trip form."""
    if type_name is None:
        return F.lit(None).cast("string")
    return c.cast("string")


def read_day_files_as(spark: SparkSession, root: str, day_filter: Column, part_col: str,
                      casts: dict[str, callable]) -> tuple[DataFrame, int]:
    """Read the chosen partitions whose files disagree on types, one scan per distinct
    footer schema, applying ``casts[col](column, stored type name)``; returns the union
    with every column that any file has, and the source row count from the footers."""
    groups = _schema_groups(spark, root, day_filter, part_col, list(casts))
    parts, total = [], 0
    for sig, paths, n in groups:
        stored = dict(sig)
        df = spark.read.option("basePath", root).option("mergeSchema", "true").parquet(*paths)
        recast = {c: cast(F.col(c) if stored.get(c) is not None else F.lit(None), stored.get(c)) for c, cast in casts.items()}
        parts.append(df.withColumns(recast))
        total += n
    if not parts:
        raise ValueError("no data files in the chosen partitions")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out, total


MIXED_COLUMNS = ["activity_date", "zLoadDate", "user_id", "device_browser_version"]


def repair_mixed_files(spark: SparkSession, root: str, day, dst: str, part_col: str = "zPartKey",
                       columns: Sequence[str] = MIXED_COLUMNS) -> DataFrame:
    """Unify one partition whose files disagree on types: the chosen columns become text.
    Written to a staging folder, checked against the source row count, then published
    at ``dst``."""
    d = to_day(day)
    casts = {c: as_text for c in columns}
    df, expected = read_day_files_as(spark, root, F.col(part_col) == F.lit(d), part_col, casts)
    staging = f"{dst}._staging_{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    got = spark.read.parquet(staging).count()
    if got != expected:
        files.remove_own(spark, staging)
        raise RuntimeError(f"repaired partition has {got} rows, source has {expected}")
    files.rename(spark, staging, dst)
    return spark.read.parquet(dst)


def to_date_type(c: Column, stored: str | None) -> Column:
    if stored == "date":
        return c
    if stored is None:
        return F.lit(None).cast("date")
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def to_timestamp_type(c: Column, stored: str | None) -> Column:
    if stored == "timestamp":
        return c
    if stored is None:
        return F.lit(None).cast("timestamp")
    return F.try_to_timestamp(c.cast("string"))


def to_string_type(c: Column, stored: str | None) -> Column:
    return as_text(c, stored)


ACTIVITY_REPAIR_CASTS = {"activity_date": to_date_type, "zLoadDate": to_timestamp_type,
                         "user_id": to_string_type, "device_browser_version": to_string_type}


def publish_days(spark: SparkSession, root: str, staging: str, replaced: str, days: Sequence[str]) -> None:
    """Put the staged folders of ``days`` in place of the table's own, which move to
    ``replaced``. A day with no staged folder is left without one. If a move fails, those
    made so far are undone, so that every day is readable as before, and the error is
    raised. The staging folder goes in either case."""
    moved: list[tuple[str, str]] = []

    def move(src: str, dst: str) -> None:
        files.rename(spark, src, dst)
        moved.append((src, dst))

    try:
        for day in days:
            move(f"{root}/{day}", f"{replaced}/{day}")
            if files.exists(spark, f"{staging}/{day}"):
                move(f"{staging}/{day}", f"{root}/{day}")
    except Exception:
        for src, dst in reversed(moved):
            files.rename(spark, dst, src)
        raise
    finally:
        files.remove_own(spark, staging)


def erase_users(spark: SparkSession, root: str, users: Sequence[str], user_col: str = "user_id",
                part_col: str = "zPartKey") -> DataFrame:
    """Remove all rows of the given users from a day-partitioned table.

    Only the days on which they appear are rewritten: staged, checked by row count, then
    swapped in (see ``publish_days``). Rows without a user stay. Returns the rows of every
    day before and after, and whether it was rewritten. The replaced folders stay under
    ``_replaced/`` as the way back; delete them to complete the erasure.
    """
    ensure_checkpoint_dir(spark)
    table = spark.read.parquet(root)
    erased = F.coalesce(F.col(user_col).isin(list(users)), F.lit(False))
    # the counts must be those from before the rewrite; one row per day
    days = (table.groupBy(part_col).agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(erased).alias("erased"))
            .checkpoint())
    left = {r[part_col]: r.rows_before - r.erased for r in days.where("erased > 0").collect()}
    if left:
        run = uuid.uuid4().hex
        staging = f"{root}/_staging_{run}"
        kept = table.where(F.col(part_col).isin(list(left)) & ~erased)
        io.sink_parquet(kept, staging, partition_by=[part_col])
        staged = spark.read.schema(table.schema).parquet(staging).groupBy(part_col).count()
        got = {r[part_col]: r["count"] for r in staged.collect()}
        if got != {day: n for day, n in left.items() if n}:
            files.remove_own(spark, staging)
            raise RuntimeError("staged row counts differ from the rows to keep")
        publish_days(spark, root, staging, f"{root}/_replaced/{run}", [f"{part_col}={day}" for day in sorted(left)])
    return days.select(part_col, "rows_before", (F.col("rows_before") - F.col("erased")).alias("rows_after"),
                       (F.col("erased") > 0).alias("rewritten"))


def repair_partition_types(spark: SparkSession, root: str, start, end, casts: dict = ACTIVITY_REPAIR_CASTS,
                           part_col: str = "zPartKey") -> DataFrame:
    """Recast columns across the day partitions of [start, end) and rewrite them safely,
    with all their other columns: stage, verify row counts per day, then swap the day
    folders (see ``publish_days``). Raises before publishing on any mismatch."""
    s, e = to_day(start), to_day(end)
    in_range = (F.col(part_col) >= F.lit(s)) & (F.col(part_col) < F.lit(e))
    df, _ = read_day_files_as(spark, root, in_range, part_col, casts)
    listing = partition_files(spark, root).where(in_range).select("path", part_col)
    footers = footer_types(spark, listing, list(casts)[:1])
    expected = {r[part_col]: int(r["n"]) for r in footers.join(listing, "path").groupBy(part_col)
                .agg(F.sum("num_rows").alias("n")).collect()}
    run = uuid.uuid4().hex
    staging = f"{root}/_staging_{run}"
    df.write.mode("errorifexists").partitionBy(part_col).parquet(staging)
    got = {r[part_col]: int(r["n"]) for r in spark.read.parquet(staging).groupBy(part_col)
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    if got != expected:
        files.remove_own(spark, staging)
        raise RuntimeError(f"staged row counts {got} differ from the source {expected}")
    publish_days(spark, root, staging, f"{root}/_replaced/{run}", [f"{part_col}={day}" for day in sorted(got)])
    # Days outside the range may still disagree on types, so read with the declared schema.
    return spark.read.schema(df.schema).parquet(root).where(in_range)


def missing_partitions(spark: SparkSession, root: str, start, end, part_col: str = "zPartKey") -> DataFrame:
    """Days of [start, end) with no data file under their partition folder."""
    spine = date_spine(spark, start, end, name="missing_day")
    listing = partition_files(spark, root)
    if part_col not in listing.columns:  # no partition folder holds a data file
        return spine
    present = listing.select(F.col(part_col).alias("missing_day")).distinct()
    return spine.join(present, "missing_day", "left_anti")


#: Rows sampled for each file to be written, from which its range of values is chosen.
SAMPLED_ROWS = 200
#: Stored bytes that one writer of a compaction sorts at once.
WRITER_BYTES = 4 * 1024 * 1024


def in_ranges(rows: DataFrame, files_of: DataFrame, part_col: str, by: str, writers: int) -> DataFrame:
    """Deal the rows of each partition to its files by ranges of ``by``, and sort them by it.

    ``rows`` have _place, a hash of each row's position, and ``files_of`` says how many files
    (_nf) a partition gets. The bounds are quantiles of a sample. Rows that agree in ``by`` are
    told apart by _place, so a value that holds most of a partition still fills several files.
    """
    several = files_of.where("_nf > 1")
    # the few partitions with more than one file need bounds; a file adds one row to the tables broadcast here
    counts = rows.join(F.broadcast(several), part_col, "left_semi").groupBy(part_col).agg(F.count(F.lit(1)).alias("_rows"))
    share = several.join(counts, part_col).select(part_col, "_nf", (F.lit(SAMPLED_ROWS) * F.col("_nf") / F.col("_rows")).alias("_share"))
    day = Window.partitionBy(part_col)
    sample = (rows.join(F.broadcast(share), part_col).where(F.pmod(F.hash("_place"), F.lit(1 << 20)) < F.col("_share") * (1 << 20))
              .select(part_col, "_nf", F.struct(F.col(by).alias("by"), F.col("_place").alias("place")).alias("key"))
              .withColumn("rank", F.row_number().over(day.orderBy("key"))).withColumn("size", F.count(F.lit(1)).over(day)))
    quantile = F.floor(F.col("rank") * F.col("_nf") / F.col("size"))
    bounds = (sample.where((quantile > F.floor((F.col("rank") - 1) * F.col("_nf") / F.col("size"))) & (F.col("rank") < F.col("size")))
              .groupBy(part_col).agg(F.collect_list("key").alias("_bounds")))
    # files are numbered through all partitions, so those of one partition go to different writers
    first = F.coalesce(F.sum("_nf").over(Window.orderBy(part_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    layout = files_of.withColumn("_first", first).join(bounds, part_col, "left").drop("_nf")
    key = F.struct(F.col(by).alias("by"), F.col("_place").alias("place"))
    slot = F.coalesce(F.size(F.filter("_bounds", lambda bound: bound < key)), F.lit(0))
    return (rows.join(F.broadcast(layout), part_col, "left")
            .repartitionById(writers, F.pmod(F.col("_first") + slot, F.lit(writers)).cast("int"))
            .sortWithinPartitions(part_col, by))


def compact_table(spark: SparkSession, src: str, dst: str, part_col: str = "zPartKey",
                  target_bytes: int = 128 * 1024 * 1024, cluster_by: str | None = None) -> DataFrame:
    """Write a compacted copy of a partitioned table: each partition gets at most
    ceil(bytes / target_bytes) files. Counts rows per partition in both copies afterwards
    and raises on any mismatch; the source is never modified.

    With ``cluster_by``, the files of a partition hold separate ranges of that column, so a
    filter on it skips most of them by their footers."""
    scan = spark.read.parquet(src)
    # One row per partition, so the broadcast is bounded by the number of partitions.
    sizes = (partition_files(spark, src).groupBy(part_col)
             .agg(F.greatest(F.lit(1), F.ceil(F.sum("length") / F.lit(target_bytes))).cast("int").alias("_nf"), F.sum("length").alias("_bytes")))
    most, total = sizes.agg(F.max("_nf"), F.sum("_bytes")).first()
    sizes = sizes.drop("_bytes")
    # A row's place in its file deals it to a writer: evenly, and alike when a task is retried.
    placed = scan.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place"))
    # An explicit partition count keeps adaptive execution from merging the writers into
    # one task; each (day, slot) still lands in exactly one task, so file counts hold. A
    # writer sorts its rows, so there are more of them for a larger table.
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (total or 0) // WRITER_BYTES)
    if cluster_by:
        out = in_ranges(placed, sizes, part_col, cluster_by, max(n, most or 1))
    else:
        out = placed.join(F.broadcast(sizes), part_col, "left").withColumn("_slot", F.pmod("_place", "_nf")).repartition(n, part_col, "_slot")
    out.select(*scan.columns).write.mode("errorifexists").partitionBy(part_col).parquet(dst)
    before = scan.groupBy(part_col).agg(F.count(F.lit(1)).alias("rows_before"))
    after = spark.read.parquet(dst).groupBy(part_col).agg(F.count(F.lit(1)).alias("rows_after"))
    report = before.join(after, part_col, "full").select(
        part_col, F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after")).persist()
    bad = report.where(F.col("rows_before") != F.col("rows_after")).limit(1).collect()
    if bad:
        raise RuntimeError(f"compacted copy differs from the source at {bad[0][part_col]}")
    return report


def file_ranges(spark: SparkSession, root: str, column: str, part_col: str = "zPartKey") -> DataFrame:
    """The rows of each file of a partitioned table and the lowest and highest value of a column in it."""
    name = F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file")
    return spark.read.parquet(root).groupBy(part_col, name).agg(
        F.count(F.lit(1)).alias("rows"), F.min(column).alias("lowest"), F.max(column).alias("highest"))


def read_day_partition(spark: SparkSession, root: str, day, part_col: str = "zPartKey",
                       schema: str | None = None) -> DataFrame:
    """Rows of one day partition, listing only that day's folder (not the whole table);
    no rows when the folder is absent."""
    d = to_day(day)
    folder = f"{root.rstrip('/')}/{part_col}={d.isoformat()}"
    if not files.exists(spark, folder):
        base = spark.read.schema(schema) if schema else spark.read
        return base.parquet(root).where(F.lit(False))
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def files_per_partition(spark: SparkSession, root: str, part_col: str = "zPartKey") -> DataFrame:
    return partition_files(spark, root).groupBy(part_col).agg(F.count(F.lit(1)).alias("files"),
                                                             F.sum("length").alias("bytes"))


def merge_schema_read(spark: SparkSession, root: str) -> DataFrame:
    """Read a partitioned folder whose files carry different columns as one table."""
    return io.scan_parquet(spark, root, merge_schema=True)


def register_partitioned_table(spark: SparkSession, name: str, location: str, schema_ddl: str,
                               part_col: str = "zPartKey") -> DataFrame:
    """Define the table over existing files only if missing, register the partitions on
    storage, and count rows per partition through the table."""
    t = io.external_table(spark, name, location, schema_ddl, [part_col])
    return t.groupBy(part_col).agg(F.count(F.lit(1)).alias("row_count"))


# --------------------------------------------------------------------------- versions

def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct rows that only one of two tables with the same columns holds.

    ``change`` is 'removed' for rows of ``old`` and 'added' for rows of ``new``. Whole rows are
    compared, with NULL equal to NULL; copies don't matter. Both tables meet in one shuffle, and
    copies collapse before it.
    """
    columns = [F.col(f"`{c}`") for c in old.columns]
    mark = "_" * (1 + max(map(len, old.columns))) + "old"  # longer than any column's name
    rows = old.withColumn(mark, F.lit(True)).unionByName(new.withColumn(mark, F.lit(False)))
    sides = rows.groupBy(*columns).agg(F.bool_and(mark).alias(f"{mark}_only"), F.bool_or(mark).alias(mark))
    return sides.where(F.col(f"{mark}_only") == F.col(mark)).select(F.when(F.col(mark), "removed").otherwise("added").alias("change"), *columns)
