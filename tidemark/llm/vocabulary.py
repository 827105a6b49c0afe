"""Exact counts over a whole corpus of words and the like, by hash and group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm import blocks
from tidemark.llm.text_arrays import text_slices

#: Hashes, groups and counts, side by side.
Counts = tuple[np.ndarray, np.ndarray, np.ndarray]
#: A task merges its counts when it holds this many entries.
HELD = 1 << 21


def summed(words: np.ndarray, groups: np.ndarray, counts: np.ndarray) -> Counts:
    """Add up the counts of equal (word, group)."""
    order = np.lexsort((groups, words)) if groups.any() else np.argsort(words)
    words, groups, counts = words[order], groups[order], counts[order]
    starts = blocks.run_starts(words, groups)
    return words[starts], groups[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def word_blocks(docs: DataFrame, entries: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Counts]) -> DataFrame:
    """Count what ``entries`` finds in texts, as rows of (bucket, word, group, count) arrays.

    ``entries(batch, data, offsets)`` gets a slice of docs and the bytes of its texts. Each
    task adds up its own counts before they are exchanged.
    """
    buckets = blocks.bucket_count(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64), np.zeros(0, np.uint16), np.zeros(0, np.int64)]
        waiting, size = [held], 0
        for batch, data, offsets in text_slices(batches, "text"):
            words, groups, counts = entries(batch, data, offsets)
            found = summed(words, groups.astype(np.uint16), counts)
            waiting.append(found)
            size += len(found[0])
            if size > HELD:
                waiting = [summed(*map(np.concatenate, zip(*waiting)))]
                size = len(waiting[0][0]) // 2
        words, groups, counts = summed(*map(np.concatenate, zip(*waiting)))
        if len(words):
            yield blocks.block_rows(blocks.bucket_of(words, buckets), word=words, group=groups, count=counts)

    return docs.mapInArrow(count, "bucket int, word binary, group binary, count binary")


def bucket_counts(table: pa.Table) -> Counts:
    """The summed (word, group, count) of all rows of a bucket."""
    return summed(*blocks.unpack(table, word=np.uint64, group=np.uint16, count=np.int64))
