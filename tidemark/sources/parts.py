"""Tables made of parts, with a manifest for each version.

A manifest is a small JSON file under ``_versions`` that names the folders which make up the
table. Readers take the newest one, so they see a change whole or not at all; no data folder is
moved or changed once written. A table has one writer at a time. Folders that no version names
any more stay until the owner of the table deletes them (``unused_parts`` lists them).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import files


@dataclass(frozen=True)
class Part:
    """A folder of Parquet files. ``key`` tells what it holds, such as a day."""

    path: str
    rows: int
    key: str = ""


@dataclass(frozen=True)
class Version:
    number: int = 0
    parts: tuple[Part, ...] = ()
    #: The last batch that each stream has merged.
    batches: dict[str, int] = field(default_factory=dict)


def current_version(spark: SparkSession, table_dir: str) -> Version:
    """The newest version; version 0 without parts where nothing is stored yet."""
    names = [e.path for e in files.list_dir(spark, f"{table_dir}/_versions") if e.path.endswith(".json") and not files.is_marker(e.path)]
    if not names:
        return Version()
    stored = json.loads(files.read_text(spark, max(names)))
    return Version(stored["number"], tuple(Part(**p) for p in stored["parts"]), stored["batches"])


def commit_parts(spark: SparkSession, table_dir: str, before: Version, parts: tuple[Part, ...],
                 batches: dict[str, int] | None = None) -> Version:
    """Make ``parts`` the next version after ``before``; fails if there is one already."""
    version = Version(before.number + 1, tuple(parts), before.batches | (batches or {}))
    path = f"{table_dir}/_versions/{version.number:012d}.json"
    if files.exists(spark, path):
        raise RuntimeError(f"another writer has stored version {version.number} of {table_dir}")
    staged = f"{table_dir}/_versions/_{uuid.uuid4().hex}"
    files.write_text(spark, staged, json.dumps({
        "number": version.number, "parts": [vars(p) for p in version.parts], "batches": version.batches}))
    files.rename(spark, staged, path)
    return version


def write_part(df: DataFrame, table_dir: str, key: str = "") -> Part:
    """Store rows as a part that no version names yet."""
    path = f"parts/{uuid.uuid4().hex}"
    df.write.parquet(f"{table_dir}/{path}")
    return Part(path, df.sparkSession.read.schema(df.schema).parquet(f"{table_dir}/{path}").count(), key)


def read_parts(spark: SparkSession, table_dir: str, parts: tuple[Part, ...], schema) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{table_dir}/{p.path}" for p in parts))


def unused_parts(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders that the newest version doesn't name: replaced parts and those of failed writes."""
    named = {p.path for p in current_version(spark, table_dir).parts}
    return [e.path for e in files.list_dir(spark, f"{table_dir}/parts") if f"parts/{e.path.rsplit('/', 1)[-1]}" not in named]


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str, fold: Callable[[DataFrame], DataFrame],
                stream: str = "stream") -> Version:
    """Merge a micro-batch into a table under its batch id; a repeated batch changes nothing.

    ``fold`` combines rows that belong together and may be applied to its own results. A new part
    is combined with older ones as long as these are at most twice as large, so a table has
    few parts and each row is rewritten a number of times that grows with the logarithm of the table.
    """
    spark = batch.sparkSession
    before = current_version(spark, table_dir)
    if batch_id <= before.batches.get(stream, -1):
        return before
    new = write_part(fold(batch), table_dir)
    kept, small, rows = list(before.parts), [new], new.rows
    while kept and kept[-1].rows <= 2 * rows:
        small.append(kept.pop())
        rows += small[-1].rows
    if len(small) > 1:
        schema = spark.read.parquet(f"{table_dir}/{new.path}").schema
        merged = write_part(fold(read_parts(spark, table_dir, tuple(small), schema)), table_dir)
        files.remove_own(spark, f"{table_dir}/{new.path}")
        new = merged
    return commit_parts(spark, table_dir, before, (*kept, new), {stream: batch_id})


def read_merged(spark: SparkSession, table_dir: str, schema, fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The newest version of a table that :func:`merge_batch` keeps; empty before the first batch."""
    return fold(read_parts(spark, table_dir, current_version(spark, table_dir).parts, schema))
