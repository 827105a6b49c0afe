"""Language identification by compression.

Each language has a dictionary of sample text. A text compresses best with the dictionary
of its own language, because the compressor finds its words there. Texts go through
in lower case and in pieces, so that a long text can't serve as its own dictionary for long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.text_arrays import text_slices

UNKNOWN = "und"
#: Sample pieces per language and their length in characters: at most 256 KB of UTF-8.
SAMPLES, SAMPLE_CHARS = 128, 512
#: Bytes compressed at once.
PIECE = 2048
#: Matches of four bytes find word stems; the window holds the whole dictionary.
SETTINGS = {"strategy": zstandard.STRATEGY_GREEDY, "min_match": 4, "window_log": 19, "hash_log": 16, "chain_log": 16, "search_log": 3}
#: Reject a text of at least this many bytes if the best dictionary saves less than this
#: share over the second best. A shorter text has too few matches to doubt it for that.
MIN_BYTES, MIN_MARGIN = 200, 0.002


def learn_dictionaries(docs: DataFrame, samples: int = SAMPLES, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Sample text per language from labelled documents (doc_id, text, lang).

    The documents of a language are dealt over ``samples`` slots by a hash, and one of each
    slot gives up to ``chars`` characters from a place that the hash chooses. The sample is
    thus bounded per language and spread over all documents. Rows without text or lang
    are left out.
    """
    known = docs.where("text is not null and lang is not null").withColumn("h", F.xxhash64("doc_id"))
    chosen = (known.groupBy("lang", F.expr(f"pmod(h, {samples})").alias("slot"))
              .agg(F.min(F.struct("h", "doc_id"))["doc_id"].alias("doc_id")).select("doc_id"))
    # at most `samples` rows per language
    picked = known.join(F.broadcast(chosen), "doc_id").select(
        "lang", "doc_id", F.expr(f"substring(text, int(1 + pmod(h, greatest(length(text) - {chars}, 0) + 1)), {chars})").alias("piece"))
    pieces: dict[str, list[str]] = {}
    for row in sorted(picked.collect()):
        pieces.setdefault(row.lang, []).append(row.piece)
    counts = known.groupBy("lang").count().collect()  # one row per language
    return {row.lang: "\n".join(pieces[row.lang]).lower().encode().ljust(8)
            for row in sorted(counts, key=lambda row: (-row["count"], row.lang))}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Add lang_pred, score and rejected to documents that have a column text.

    score is the share that the best dictionary saves over the second best, 0 to 1. Texts
    that are null or have no letter, and all texts if there are no dictionaries, give
    ``und`` and 0 and are rejected, as are those with a narrow margin. A tie goes to the first dictionary,
    which is that of the most common language. With one dictionary, every text with a letter gets its language
    and 1. Columns of these names in the input are replaced.
    """
    names = list(dictionaries)
    docs = docs.drop("lang_pred", "score", "rejected")

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settings, coders = zstandard.ZstdCompressionParameters(write_content_size=False, write_dict_id=False, **SETTINGS), []
        for content in dictionaries.values():
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(compression_params=settings)
            coders.append(zstandard.ZstdCompressor(dict_data=shared, compression_params=settings).compress)
        for batch, data, offsets in text_slices(batches, "text"):
            data, predicted, scores = data.tobytes(), [], []
            for start, end in zip(offsets[:-1], offsets[1:]):
                text = data[start:end].decode().lower()
                if not names or not any(map(str.isalpha, text)):
                    predicted.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                text = text.encode()
                pieces = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
                sizes = np.array([sum(len(code(piece)) for piece in pieces) for code in coders])
                best = int(sizes.argmin())
                predicted.append(names[best])
                scores.append(1 - float(sizes[best]) / float(np.delete(sizes, best).min()) if len(names) > 1 else 1.0)
            rejected = [lang == UNKNOWN or size >= MIN_BYTES and score < MIN_MARGIN
                        for lang, score, size in zip(predicted, scores, np.diff(offsets))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(predicted, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=[*batch.schema.names, "lang_pred", "score", "rejected"])

    added = StructType().add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return docs.mapInArrow(classify, StructType([*docs.schema, *added]))


def fold(folds: int) -> Column:
    """A fixed split of documents by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of the documents with a language and predict all of them."""
    dictionaries = learn_dictionaries(docs.where(fold(5) != 0))
    found = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")
