"""File-system helpers over the Hadoop FileSystem API, so the same calls work on local
disk, HDFS and object stores. Only metadata operations run on the driver; data never does."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    bytes: int
    modified_ms: int
    is_dir: bool


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_dir(spark: SparkSession, path: str) -> list[FileEntry]:
    """Direct children of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [
        FileEntry(str(s.getPath().toString()), int(s.getLen()), int(s.getModificationTime()), bool(s.isDirectory()))
        for s in fs.listStatus(p)
    ]


def branches(spark: SparkSession, root: str, least: int = 256) -> list[str]:
    """Folders that together hold every data file under ``root``, ``least`` or more where the tree is wide enough.

    Spark lists a single root folder by folder on the driver, but many of them in tasks. A
    folder that has data files of its own is kept whole; hidden ones are left out, as Spark does.
    """
    fs, top = _fs(spark, root)
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    whole, level = [], [str(fs.makeQualified(top).toString())]
    while level and len(whole) + len(level) < least:
        below = []
        for folder in level:
            folders = []
            for child in fs.listStatus(path_of(folder)):
                path = str(child.getPath().toString())
                if is_hidden(path.rsplit("/", 1)[-1]):
                    continue
                if not child.isDirectory():
                    whole.append(folder)
                    break
                folders.append(path)
            else:
                below += folders
        level = below
    return whole + level


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic on HDFS and local disk; on object stores a copy, hence the single-writer rule."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (staging areas)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def is_marker(name: str) -> bool:
    """Marker and hidden files that carry no rows: _SUCCESS, _committed_*, .crc and the like."""
    base = name.rstrip("/").rsplit("/", 1)[-1]
    return base.startswith("_") or base.startswith(".")


def is_hidden(name: str) -> bool:
    """Whether Spark's readers pass over a file or folder of this name."""
    return name.startswith(".") or name.startswith("_") and "=" not in name


def storage_of(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The storage system that a path names, for use in tasks, and the path in it."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return arrow_fs.LocalFileSystem(), uri
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    try:
        return arrow_fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + colon + rest)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError) as error:
        raise ValueError(f"files and footers on {scheme}:// can't be read in tasks: {error}") from error


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small text file."""
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
