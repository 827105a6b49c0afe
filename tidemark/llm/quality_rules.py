"""Quality rules: does a text use characters and common words as its language does?

References are learned from the corpus: for each language, the shares of character classes
and of its most common words. A document is compared with every language by Jensen-Shannon
distance and fails if even the closest is far. How far the words may be is learned as well,
from the documents of each language and about equal length. Short documents are judged by the base rules
alone, because their histograms say little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm import vocabulary
from tidemark.llm.text_arrays import IS_SPACE, LOWER, PrefixHash, Words, integers, mix, split_words, text_slices, word_hashes

MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5
COMMON_WORDS = 64
#: Words a document needs before its histograms count, and the distances it may have. The
#: one of words holds only where a language has too few documents to learn it.
GUARD_WORDS = 50
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.5
#: Two bands of length per doubling; documents that a band needs; and how many times as far
#: above the median as its closest hundredth lies below it a document may be.
LENGTH_BANDS, BAND_DOCUMENTS, SPREAD = 24, 30, 2
References = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
#: Classes of bytes: lower case, upper case, digits, blanks, punctuation, other ASCII, the rest.
CLASS = np.full(256, 5)
for _number, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\v\f", b".,;:!?'\"()-")):
    CLASS[list(_members)] = _number
CLASS[128:] = 6
CLASSES = 7


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.append(0, np.cumsum(flags))[offsets])


def _class_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes of each class in each text."""
    cells = np.repeat(np.arange(len(offsets) - 1) * CLASSES, np.diff(offsets)) + CLASS[data]
    return np.bincount(cells, minlength=(len(offsets) - 1) * CLASSES).reshape(-1, CLASSES)


def repeated_lines(data: np.ndarray, offsets: np.ndarray, hashes: PrefixHash) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, per text."""
    feeds = np.flatnonzero(data == 10)
    starts = np.union1d(feeds + 1, offsets[:-1][offsets[:-1] < offsets[1:]])
    starts = starts[starts < len(data)]
    text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(feeds, len(data))[np.searchsorted(feeds, starts)], offsets[text + 1])
    filled = np.append(0, np.cumsum(~IS_SPACE[data]))
    worded = filled[ends] > filled[starts]
    text, keys = text[worded], mix(hashes.ranges(starts[worded], ends[worded]))
    _, first = np.unique(mix(keys + text.astype(np.uint64)), return_index=True)
    count = len(offsets) - 1
    return np.bincount(text, minlength=count) - np.bincount(text[first], minlength=count)


def repeated_words(hashes: np.ndarray, words: Words, window: int = WINDOW) -> np.ndarray:
    """Words that lie in a window of words found twice or more in their text, per text."""
    text, number = words.text, np.arange(len(hashes))
    starts = number[number + window <= words.bounds[1:][text]] if len(hashes) else number
    keys = text[starts].astype(np.uint64)
    for i in range(window):
        keys = mix(keys + hashes[starts + i])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = starts[counts[inverse] > 1] if len(starts) else starts
    change = np.bincount(again, minlength=len(hashes) + 1) - np.bincount(again + window, minlength=len(hashes) + 1)[:len(hashes) + 1]
    return _per_text(np.cumsum(change)[:-1] > 0, words.bounds)


def distances(shares: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance (0 to 1) of each row to its closest reference."""
    def information(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(q > 0, q, 1)), 0).sum(axis=1)

    least = np.ones(len(shares))
    for reference in references:
        middle = (shares + reference) / 2
        apart = (information(shares, middle) + information(np.broadcast_to(reference, shares.shape), middle)) / 2
        least = np.minimum(least, np.sqrt(np.clip(apart, 0, 1)))
    return least


def length_bands(n_words: np.ndarray) -> np.ndarray:
    return np.clip(2 * np.log2(np.maximum(n_words, 1) / GUARD_WORDS), 0, LENGTH_BANDS - 1).astype(np.int64)


def word_distances(data: np.ndarray, words: Words, common: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The distance of the words of each text (column) to each language (row)."""
    lowered, count = word_hashes(LOWER[data], words) | np.uint64(1 << 20), len(words.counts)
    out = np.ones((len(common), count))
    for language, (known, reference) in enumerate(zip(common, shares)):
        order = np.argsort(known)
        at = np.minimum(np.searchsorted(known[order], lowered), len(known) - 1)
        column = np.where(known[order][at] == lowered, order[at], len(known))
        seen = np.bincount(words.text * (len(known) + 1) + column, minlength=count * (len(known) + 1)).reshape(count, -1)
        out[language] = distances(seen / np.maximum(words.counts, 1)[:, None], reference[None])
    return out


def learn_limits(docs: DataFrame, common: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The largest word distance by language and length band, from documents (text, group).

    Texts that aren't prose lie far above the median, so the spread is measured below it. A
    band with few documents takes the limit of the next shorter one, which is wider. Copies
    say nothing about the spread: equal distances count once, and no limit is under three
    quarters of the distance of a text without any common word.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            words, group = split_words(data, offsets), integers(batch.column("group"))
            apart, use = word_distances(data, words, common, shares)[group, np.arange(batch.num_rows)], words.counts >= GUARD_WORDS
            yield pa.RecordBatch.from_arrays([pa.array(c[use]) for c in (group.astype(np.int32), length_bands(words.counts), apart)], names=["group", "band", "apart"])

    limits = np.full((len(common), LENGTH_BANDS), np.nan)
    for row in (docs.mapInArrow(measure, "group int, band long, apart double").distinct().groupBy("group", "band")
                .agg(F.count("*").alias("size"), F.percentile_approx("apart", [0.01, 0.5]).alias("apart")).where(F.col("size") >= BAND_DOCUMENTS).collect()):
        low, middle = row.apart
        limits[row.group, row.band] = middle + SPREAD * (middle - low)
    without = np.eye(COMMON_WORDS + 1)[-1:]
    least = np.array([0.75 * distances(without, reference[None])[0] for reference in shares])
    for band in range(LENGTH_BANDS):
        shorter = limits[:, band - 1] if band else MAX_WORD_DISTANCE
        limits[:, band] = np.where(np.isnan(limits[:, band]), shorter, limits[:, band])
    return np.maximum(limits, least[:, None])


def learn_references(docs: DataFrame) -> References:
    """Character-class shares, common words, their shares and the limits of word distance, by
    language of (text, lang).

    Each word table has COMMON_WORDS columns and one for all other words. Languages are the
    non-null values of lang; without any, the tables have no rows.
    """
    languages = [r.lang for r in docs.where("lang is not null").groupBy("lang").count().orderBy("lang").collect()]
    if not languages:
        return np.zeros((0, CLASSES)), np.zeros((0, COMMON_WORDS), np.uint64), np.zeros((0, COMMON_WORDS + 1)), np.zeros((0, LENGTH_BANDS))
    numbered = docs.sparkSession.createDataFrame(list(enumerate(languages)), "group int, lang string")
    grouped = docs.join(F.broadcast(numbered), "lang").select("text", "group")

    def entries(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> vocabulary.Counts:
        group, words = integers(batch.column("group")), split_words(data, offsets)
        # numbers below CLASSES stand for character classes
        seen = _class_counts(data, offsets)
        text, number = np.nonzero(seen)
        return (np.concatenate([word_hashes(LOWER[data], words) | np.uint64(1 << 20), number.astype(np.uint64)]),
                group[np.concatenate([words.text, text])], np.append(np.ones(len(words.starts), np.int64), seen[text, number]))

    def most(table: pa.Table) -> pa.Table:
        words, groups, counts = vocabulary.bucket_counts(table)
        order = np.lexsort((words, -counts, groups))
        place = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
        total = np.bincount(groups, np.where(words >= CLASSES, counts, 0), minlength=len(languages)).astype(np.int64)
        order = order[(place < COMMON_WORDS + CLASSES) | (words[order] < CLASSES)]
        return pa.table({"group": np.append(groups[order].astype(np.int32), np.arange(len(languages), dtype=np.int32)),
                         "word": np.append(words[order].view(np.int64), np.full(len(languages), CLASSES)),
                         "count": np.append(counts[order], total)})

    counted = (vocabulary.word_blocks(grouped, entries).groupBy("bucket")
               .applyInArrow(most, "group int, word long, count long").groupBy("group", "word").agg(F.sum("count").alias("count")))
    fixed = F.expr(f"word between 0 and {CLASSES}")
    place = F.row_number().over(Window.partitionBy("group", fixed).orderBy(F.desc("count"), "word"))
    classes, words, shares = np.zeros((len(languages), CLASSES)), np.zeros((len(languages), COMMON_WORDS), np.uint64), np.zeros((len(languages), COMMON_WORDS + 1))
    for row in counted.withColumn("place", place).where((F.col("place") <= COMMON_WORDS) | fixed).collect():
        if 0 <= row.word < CLASSES:
            classes[row.group, row.word] = row["count"]
        elif row.word == CLASSES:
            shares[row.group, -1] = row["count"]
        else:
            words[row.group, row.place - 1] = np.int64(row.word).view(np.uint64)
            shares[row.group, row.place - 1] = row["count"]
    shares[:, -1] -= shares[:, :-1].sum(axis=1)
    classes, shares = (a / np.maximum(a.sum(axis=1, keepdims=True), 1) for a in (classes, shares))
    return classes, words, shares, learn_limits(grouped, words, shares)


def judge_quality(docs: DataFrame, references: References) -> DataFrame:
    """Measure documents (doc_id, text) and decide which to keep.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, class_distance and word_distance (to the closest language). A null or empty text
    has no words and fails. Without references the base rules decide alone.
    """
    classes, common, shares, limits = references

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            words, count = split_words(data, offsets), batch.num_rows
            hashes = PrefixHash(data)
            own, n_words = mix(hashes.ranges(words.starts, words.ends)), words.counts
            repeated = repeated_words(own, words)
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            seen = _class_counts(data, offsets)
            class_distance = distances(seen / np.maximum(seen.sum(axis=1, keepdims=True), 1), classes) if len(classes) else np.zeros(count)
            word_distance, limit = np.zeros(count), np.ones(count)
            if len(common):
                apart = word_distances(data, words, common, shares)
                closest = apart.argmin(axis=0)
                word_distance, limit = apart[closest, np.arange(count)], limits[closest, length_bands(n_words)]
            odd = (n_words >= GUARD_WORDS) & ((class_distance > MAX_CLASS_DISTANCE) | (word_distance > limit))
            columns = {"doc_id": batch.column("doc_id"), "n_words": n_words,
                       "word_chars": _per_text(((data & 0xC0) != 0x80) & ~IS_SPACE[data], offsets),
                       "n_symbols": _per_text(_SYMBOLS[data], offsets), "n_dup_lines": repeated_lines(data, offsets, hashes),
                       "n_repeat_words": repeated, "base_failed": failed, "kept": ~failed & ~odd,
                       "class_distance": class_distance, "word_distance": word_distance}
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))

    return docs.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, kept boolean, class_distance double, word_distance double")
