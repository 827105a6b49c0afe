"""Spelling variants: words that differ from a far more frequent one by a single edit.

Two words are one inserted, deleted or replaced code point apart exactly when their common
prefix and suffix together reach the longer length minus one. To find such pairs, the places
of the edit are cut into gaps of two code points. Words meet when they agree on all but one
gap, so a group holds as many words as the gap has fillings. Groups are laid out as padded
matrices of code points and compared tile by tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import block_rows, bucket_of, run_starts
from tidemark.llm.storage import RunTables
from tidemark.llm.text_arrays import mix

LETTERS = "[A-Za-zÀ-ÿ]"
#: Words that one task lays out at once, in a bucket and before the exchange.
WORDS = 1 << 16
#: Words in a tile, and pairs of tiles that are compared at once.
TILE, TILES = 32, 1024
#: Gaps of a word at most; in words of more than 32 code points a gap is longer than two.
GAPS = 16
_BASE = np.uint64(0x9E3779B97F4A7C15)


def count_words(texts: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of the runs of letters in the column text, with only A-Z in lower case.

    Words of fewer code points or occurrences are left out. A null text has no words.
    """
    upper, lower = ("".join(map(chr, range(a, a + 26))) for a in (65, 97))
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    words = texts.select(F.explode(runs).alias("run")).groupBy("run").count()
    return words.groupBy(F.translate("run", upper, lower).alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= min_count)


def gap_of(longer: int) -> int:
    """Code points in a gap of words whose longer one has ``longer``."""
    return max(2, -(-longer // GAPS))


def _keys(codes: np.ndarray, longer: int) -> Iterator[np.ndarray]:
    """For each gap, a hash of all that stands outside it; its last four bits number the gap.

    The words are the shorter or the longer ones of their pairs, which have ``longer`` code points.
    """
    before = np.zeros((codes.shape[1] + 1, len(codes)), np.uint64)
    behind = np.zeros_like(before)
    for place in range(codes.shape[1]):
        before[place + 1] = (before[place] + codes[:, place] + np.uint64(1)) * _BASE
        behind[place + 1] = (behind[place] + codes[:, -1 - place] + np.uint64(1)) * _BASE
    gap = gap_of(longer)
    for number, start in enumerate(range(0, longer, gap)):
        outside = mix(before[start]) + mix(behind[longer - min(start + gap, longer)] + np.uint64(longer))
        yield mix(outside) & ~np.uint64(15) | np.uint64(number)


def _lay_out(words: list[str], counts: list[int], buckets: int) -> Iterator[pa.RecordBatch]:
    """Each word once per gap, as the pair's longer and as its shorter one."""
    lengths, counts = np.array([len(w) for w in words]), np.array(counts, np.int64)
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        codes = np.frombuffer("".join(words[i] for i in own).encode("utf-32-le"), np.uint32).reshape(-1, length)
        small = codes.astype(np.uint8) if codes.max() < 256 else codes
        packed = np.ascontiguousarray(small).view(np.dtype((np.void, length * small.itemsize))).ravel()
        for longer in (length, length + 1):
            for keys in _keys(codes.astype(np.uint64), longer):
                rows = block_rows(bucket_of(keys, buckets), key=keys, n=counts[own], codes=packed)
                yield rows.append_column("length", pa.array([length] * rows.num_rows, pa.int32())).append_column(
                    "longer", pa.array([longer] * rows.num_rows, pa.int32()))


def tile_pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places with equal keys in sorted keys, from tiles that share a key."""
    tiles = -(-len(keys) // TILE)
    whole = np.append(keys, np.repeat(~keys[-1:], tiles * TILE - len(keys))).reshape(tiles, TILE)
    last = np.minimum(np.arange(1, tiles + 1) * TILE, len(keys)) - 1
    left = np.arange(tiles)
    above = np.triu(np.ones((TILE, TILE), bool), 1)
    for apart in range(tiles):
        left = left[left + apart < tiles]
        left = left[keys[last[left]] == whole[left + apart, 0]] if apart else left
        if not len(left):
            return
        for start in range(0, len(left), TILES):
            a = left[start:start + TILES]
            same = whole[a][:, :, None] == whole[a + apart][:, None, :]
            tile, i, j = np.nonzero(same & above if not apart else same)
            a = a[tile] * TILE
            i, j = a + i, a + apart * TILE + j
            inside = j < len(keys)
            yield i[inside], j[inside]


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns are equal, up to all but one."""
    return np.minimum(np.where((a == b).all(axis=1), a.shape[1], (a != b).argmax(axis=1)), a.shape[1] - 1)


def _compare(bucket: pa.Table) -> pa.Table:
    """For each word of a bucket, how many words are near it there and the most frequent of them."""
    longer = bucket["longer"][0].as_py()
    keys = np.frombuffer(b"".join(bucket["key"].to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(bucket["n"].to_pylist()), np.int64)
    front = np.zeros((len(keys), longer), np.uint32)
    back, lengths, at = np.zeros_like(front), np.zeros(len(keys), np.int64), 0
    for key, codes, length in zip(bucket["key"].to_pylist(), bucket["codes"].to_pylist(), bucket["length"].to_pylist()):
        size = len(key) // 8
        own = np.frombuffer(codes, np.uint8 if len(codes) == size * length else np.uint32).reshape(size, length)
        front[at:at + size, :length], back[at:at + size, :length] = own, own[:, ::-1]
        lengths[at:at + size] = length
        at += size
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    order = order[np.repeat(np.diff(np.append(starts, len(order))) > 1, np.diff(np.append(starts, len(order))))]
    found = [(np.zeros(0, np.int64),) * 2]
    for i, j in tile_pairs(keys[order]) if len(order) else ():
        i, j = order[i], order[j]
        full = np.maximum(lengths[i], lengths[j]) == longer
        i, j = i[full], j[full]
        prefix = _common(front[i], front[j])
        # a pair that agrees outside several gaps counts in the one where its prefix ends
        near = (prefix + _common(back[i], back[j]) >= longer - 1) & (prefix // gap_of(longer) == (keys[i] & np.uint64(15)).astype(np.int64))
        found.append((i[near], j[near]))
    i, j = (np.concatenate(side) for side in zip(*found))
    word, near = np.concatenate([i, j]), np.concatenate([j, i])
    names = front.view(f"U{longer}").ravel()
    _, rank = np.unique(names[near], return_inverse=True)
    order = np.lexsort((rank, -counts[near], word))
    word, near = word[order], near[order]
    first = run_starts(word)
    return pa.table({
        "word": pa.array(names[word[first]].tolist(), pa.string()), "n_near": pa.array(np.diff(np.append(first, len(word))), pa.int64()),
        "near_n": pa.array(counts[near[first]], pa.int64()), "near": pa.array(names[near[first]].tolist(), pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) for the words (word, n) that have a word one edit away.

    near is the most frequent such word, of equally frequent ones the smallest in code-point
    order, and near_n its count. Words must be distinct, not null and not empty. The number of
    buckets follows the number of words, so a task holds about as many words at any size.
    """
    buckets = 1 + words.count() // WORDS

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list[str], list[int]] = ([], [])
        for batch in batches:
            held[0].extend(batch.column("word").to_pylist())
            held[1].extend(batch.column("n").to_pylist())
            if len(held[0]) >= WORDS:
                yield from _lay_out(*held, buckets)
                held = ([], [])
        yield from _lay_out(*held, buckets)

    laid = words.select("word", "n").mapInArrow(lay_out, "bucket int, key binary, n binary, codes binary, length int, longer int")
    found = laid.groupBy("bucket", "longer").applyInArrow(_compare, "word string, n_near long, near_n long, near string")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    ).select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near"))


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """Map each word (word, n) to the spelling it varies.

    A word's form is the most frequent word one edit away, if that occurs at least ``times``
    (2 or more) as often; else null. root follows forms to the last one and is the word itself
    where there is none. Also returns n, n_near (words one edit away) and form_n. Repeated words
    add up; null and empty words are left out; no words give no rows.
    """
    stored = RunTables(words.sparkSession, "spelling-variants").store
    words = stored(words.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")), "words")
    is_form = F.col("near_n") >= times * F.col("n")
    judged = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "forms")

    # each form is so much more frequent that chains are short; every step doubles what a link spans
    most = words.agg(F.max("n")).first()[0] or 1
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    for step in range(math.ceil(math.log2(1 + max(1, math.log(most, times))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{step}")
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
