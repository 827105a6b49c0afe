"""Exchange of many small entries as few large rows.

Signatures and hashes number in the billions. A row for each would cost far more than its
eight bytes, so a task groups its entries by bucket and emits one row per bucket that holds
them as arrays; Spark shuffles those rows by bucket and hands each bucket to one call.
The number of buckets follows ``spark.sql.shuffle.partitions``, so that setting bounds what
one call holds, as it does for Spark's own aggregates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def bucket_count(spark: SparkSession) -> int:
    return 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, from its high 32 bits.

    The low 32 bits then tell the hashes of one bucket apart but for about one pair in four
    billion; callers that verify what they match exchange only those.
    """
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def block_rows(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, with the entries of columns that belong to it as bytes."""
    if len(bucket) and bucket.max() < 1 << 16:
        bucket = bucket.astype(np.uint16)  # sorts in linear time
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    out = [pa.array(found.astype(np.int32))]
    for values in columns.values():
        raw, width = np.ascontiguousarray(values[order]).view(np.uint8), values.itemsize
        offsets = np.append(starts, len(order)).astype(np.int32) * width
        out.append(pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(offsets), pa.py_buffer(raw)]))
    return pa.RecordBatch.from_arrays(out, names=["bucket", *columns])


def unpack(table: pa.Table, **types: type) -> list[np.ndarray]:
    """The arrays of all rows of a bucket, joined."""
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in types.items()]


def run_starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in columns that are sorted together."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)
