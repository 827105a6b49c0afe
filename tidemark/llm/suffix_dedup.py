"""Removal of byte strings that an earlier document already has.

A string of 50 bytes is repeated if it also starts in a document with a smaller doc_id. To
bring equal strings together without sorting every suffix of the corpus, each string is
known by its anchor: of the 20-byte pieces in it, the one with the least hash. Equal strings
have equal anchors. An anchor whose surroundings are equal in an earlier document settles
all strings around it. Where only the anchor is equal, a match ends nearby: there the
suffixes from the anchor, and the reversed texts before it, are sorted, and common
extensions on both sides tell which strings are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm import blocks
from tidemark.llm.storage import RunTables
from tidemark.llm.text_arrays import PrefixHash, integers, mix, text_bytes, text_slices

LENGTH, PIECE = 50, 20
#: Strings start at most this many bytes before their anchor.
BEFORE = LENGTH - PIECE
#: Text whose anchors are found at once: the arrays for it fit a processor's cache.
CACHED_BYTES = 1 << 15


def find_anchors(data: np.ndarray, offsets: np.ndarray, hashes: PrefixHash) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors of all strings of LENGTH bytes, and their texts."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(data) - PIECE + 1)
    # the high half decides, the position breaks ties to the left
    least = mix(hashes.ranges(at, at + PIECE)) & np.uint64(0xFFFFFFFF << 32) | at.astype(np.uint64)
    span = 1
    while span * 2 <= BEFORE + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = BEFORE + 1 - span
    least = np.minimum(least[:len(least) - rest], least[rest:])
    inside = np.zeros(len(data) + 1, np.int64)
    long_ = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long_], 1)
    np.add.at(inside, offsets[1:][long_] - LENGTH + 1, -1)
    anchors = (least[np.cumsum(inside)[:len(least)] > 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    anchors = anchors[blocks.run_starts(anchors)]
    return anchors, np.searchsorted(offsets, anchors, "right") - 1


class SuffixSorter:
    """Sorts byte strings (rows of equal width), eight bytes at a time."""

    def __init__(self, strings: np.ndarray):
        self.strings, self.width = strings, strings.shape[1]
        padded = np.zeros((len(strings), -(-self.width // 8) * 8), np.uint8)
        padded[:, :self.width] = strings
        # as big-endian numbers, eight bytes compare like text
        self.words = padded.view(">u8").astype(np.uint64)

    def sort(self) -> np.ndarray:
        """The order of the strings; equal ones go by number."""
        return np.lexsort(self.words.T[::-1])

    def classes(self, order: np.ndarray) -> np.ndarray:
        """Common prefix of each string with the one before it."""
        different = self.strings[order[1:]] != self.strings[order[:-1]]
        common = np.where(different.any(axis=1), different.argmax(axis=1), self.width)
        return np.append(0, common)


def repeated_around(before: np.ndarray, after: np.ndarray, room_before: np.ndarray, room_after: np.ndarray,
                    docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings reach before and after each anchor; (0, 0) for none.

    ``before`` has the bytes before the anchor, nearest first; ``after`` those from it on. The
    rooms tell how many of them lie in the document.
    """
    sorters = SuffixSorter(before), SuffixSorter(after)
    orders = [s.sort() for s in sorters]
    common = [s.classes(o) for s, o in zip(sorters, orders)]
    left, right = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    for reach in range(BEFORE + 1):
        classes = []
        for order, shared, depth in zip(orders, common, (reach, LENGTH - reach)):
            number = np.empty(len(docs), np.int64)
            number[order] = np.cumsum(shared < depth)
            classes.append(number)
        valid = np.flatnonzero((room_before >= reach) & (room_after >= LENGTH - reach))
        if not len(valid):
            continue
        group = classes[0][valid] * (len(docs) + 1) + classes[1][valid]
        order = np.argsort(group)
        starts = blocks.run_starts(group[order])
        least = np.repeat(np.minimum.reduceat(docs[valid[order]], starts), np.diff(np.append(starts, len(order))))
        found = valid[order][docs[valid[order]] > least]
        left[found] = reach
        right[found] = np.maximum(right[found], LENGTH - reach)
    return left, right


def remove_repeats(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Remove from each document (doc_id, text) the strings that earlier documents have.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the remaining bytes), kept,
    the remaining text (null for a null text), and the columns named in ``carry``.
    Every byte in a string of 50 bytes that also starts in a document with a smaller doc_id
    goes; matches never cross documents. Where a cut leaves part of a character, kept lacks it. A
    null text is empty; an empty table gives no rows; other columns are ignored. Rows that
    repeat a doc_id don't remove each other's text.
    """
    spark = docs.sparkSession
    # documents and anchors are both dealt by bucket, so exchanged rows go with its square
    stored, buckets = RunTables(spark, "suffix-dedup").store, int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text", *([F.struct(*carry).alias("carried")] if carry else []))

    def places(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes = PrefixHash(data)
        at, text = find_anchors(data, offsets, hashes)
        start, end = np.maximum(at - BEFORE, offsets[text]), np.minimum(at + LENGTH, offsets[text + 1])
        return (mix(hashes.ranges(at, at + PIECE)), mix(hashes.ranges(start, end) + (at - start).astype(np.uint64)),
                integers(batch.column("doc_id"))[text], (at - offsets[text]).astype(np.uint32))

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_slices(batches, "text"):
            key, around, doc, at = map(np.concatenate, zip(*(places(*part) for part in text_slices([batch], "text", CACHED_BYTES))))
            if len(at):
                yield blocks.block_rows(blocks.bucket_of(mix(key), buckets), key=key.astype(np.uint32), around=around, doc=doc, at=at)

    def match(table: pa.Table) -> pa.Table:
        key, around, doc, at = blocks.unpack(table, key=np.uint32, around=np.uint64, doc=np.int64, at=np.uint32)
        order = np.argsort(key)
        starts = blocks.run_starts(key[order])
        sizes = np.diff(np.append(starts, len(order)))
        least, most = np.minimum.reduceat(doc[order], starts), np.maximum.reduceat(doc[order], starts)
        order = order[np.repeat(least < most, sizes)]
        order = order[np.lexsort((doc[order], around[order], key[order]))]
        key, around, doc, at = key[order], around[order], doc[order], at[order]
        if not len(order):
            return _MATCHES.empty_table()
        starts = blocks.run_starts(key, around)
        settled = doc > np.repeat(doc[starts], np.diff(np.append(starts, len(doc))))
        starts = blocks.run_starts(key)
        sizes = np.diff(np.append(starts, len(doc)))
        unsettled = np.repeat(np.add.reduceat((doc > np.repeat(np.minimum.reduceat(doc, starts), sizes)) & ~settled, starts, dtype=np.int64) > 0, sizes)
        use = settled | unsettled
        key = np.where(settled, np.uint32(0), key | np.uint32(1))
        return pa.Table.from_batches([blocks.block_rows(doc[use] % buckets, doc=doc[use], at=at[use], key=key[use])]).cast(_MATCHES)

    def cut(texts: pa.Table, matches: pa.Table) -> pa.Table:
        data, offsets = text_bytes(texts.column("text").combine_chunks()) if texts.num_rows else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
        doc, at, key = blocks.unpack(matches, doc=np.int64, at=np.uint32, key=np.uint32)
        ids = integers(texts.column("doc_id").combine_chunks()) if texts.num_rows else np.zeros(0, np.int64)
        order = np.argsort(ids, kind="stable")
        doc, at, key = doc[key > 0], at[key > 0].astype(np.int64), key[key > 0]
        text = order[np.searchsorted(ids[order], doc)] if len(doc) else doc
        start, end = offsets[text], offsets[text + 1]
        here = start + at
        padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
        around = padded[here[:, None] + np.arange(BEFORE + LENGTH)]
        rooms = np.stack([np.minimum(at, BEFORE), np.minimum(end - here, LENGTH)], axis=1).astype(np.uint8)
        return pa.Table.from_batches([blocks.block_rows(
            blocks.bucket_of(mix(key.astype(np.uint64)), buckets), doc=doc, at=at.astype(np.uint32), room=rooms.view(np.uint16).ravel(),
            around=np.ascontiguousarray(around).view(f"V{BEFORE + LENGTH}").ravel())]).cast(_CUTS)

    def extend(table: pa.Table) -> pa.Table:
        doc, at, room, around = blocks.unpack(table, doc=np.int64, at=np.uint32, room=np.uint16, around=np.uint8)
        around, rooms = around.reshape(-1, BEFORE + LENGTH), room.view(np.uint8).reshape(-1, 2).astype(np.int64)
        left, right = repeated_around(np.ascontiguousarray(around[:, BEFORE - 1::-1]), np.ascontiguousarray(around[:, BEFORE:]), rooms[:, 0], rooms[:, 1], doc)
        found = right > 0
        doc, at = doc[found], at[found].astype(np.int64)
        return pa.Table.from_batches([blocks.block_rows(doc % buckets, doc=doc, start=(at - left[found]).astype(np.uint32), end=(at + right[found]).astype(np.uint32))]).cast(_SPANS)

    def remove(texts: pa.Table, spans: pa.Table) -> pa.Table:
        doc, start, end = blocks.unpack(spans, doc=np.int64, start=np.uint32, end=np.uint32)
        order = np.argsort(doc)
        doc, start, end = doc[order], start[order].astype(np.int64), end[order].astype(np.int64)
        rows = []
        for batch in texts.to_batches():
            data, offsets = text_bytes(batch.column("text"))
            absent = batch.column("text").is_null().to_pylist()
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                text = data[offsets[i]:offsets[i + 1]]
                own = slice(*np.searchsorted(doc, [doc_id, doc_id + 1]))
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, start[own], 1)
                np.add.at(change, np.minimum(end[own], len(text)), -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = text[~gone].tobytes()
                rows.append((doc_id, len(text), len(text) - len(kept), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest(),
                             None if absent[i] else kept.decode(errors="ignore")))
        result = pa.table(list(zip(*rows)) if rows else [[]] * 6, _RESULT)
        return result.append_column("carried", texts.column("carried")) if carry else result

    def settled_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends, docs = [], [], []
            for doc, at, key in zip(*(batch.column(c).to_pylist() for c in ("doc", "at", "key"))):
                settled = np.frombuffer(key, np.uint32) == 0
                at = np.frombuffer(at, np.uint32)[settled].astype(np.int64)
                docs.append(np.frombuffer(doc, np.int64)[settled].tobytes())
                # the end may lie past the end of the text, where nothing is left to remove
                starts.append(np.maximum(at - BEFORE, 0).astype(np.uint32).tobytes())
                ends.append((at + LENGTH).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("bucket"), *(pa.array(c, pa.binary()) for c in (docs, starts, ends))], schema=_SPANS)

    # both steps that need the texts take them from one exchange, so these must be the same columns
    texts = docs.withColumn("bucket", F.expr(f"int(pmod(doc_id, {buckets}))")).groupBy("bucket")
    matches = stored(docs.select("doc_id", "text").mapInArrow(anchor, "bucket int, key binary, around binary, doc binary, at binary").groupBy("bucket")
                     .applyInArrow(match, "bucket int, doc binary, at binary, key binary"), "matches")
    extended = (texts.cogroup(matches.groupBy("bucket")).applyInArrow(cut, "bucket int, doc binary, at binary, room binary, around binary")
                .groupBy("bucket").applyInArrow(extend, "bucket int, doc binary, start binary, end binary"))
    spans = extended.union(matches.mapInArrow(settled_spans, "bucket int, doc binary, start binary, end binary"))
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    if not carry:
        return texts.cogroup(spans.groupBy("bucket")).applyInArrow(remove, result)
    schema = StructType.fromDDL(result).add(docs.schema["carried"])
    return texts.cogroup(spans.groupBy("bucket")).applyInArrow(remove, schema).select("*", "carried.*").drop("carried")


def _arrays(*names: str) -> pa.Schema:
    return pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in names)])


_MATCHES, _SPANS, _CUTS = _arrays("doc", "at", "key"), _arrays("doc", "start", "end"), _arrays("doc", "at", "room", "around")
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept_sha256", pa.string()), ("kept", pa.string())])
