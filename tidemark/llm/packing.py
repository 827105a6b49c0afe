"""Pack tokenized documents into fixed-length training sequences of several lengths.

Documents longer than the longest window give whole windows. What is left of each goes to
the tier of its length. Tiers are packed from the longest: each window starts with the
longest piece at hand, is filled with the largest pieces that fit, and a last gap takes the
head of a shorter piece. So padding occurs only in the last window of a task.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidemark.llm.text_arrays import text_slices

#: Window lengths, shortest first.
TIERS = (128, 256, 512, 1024)
#: Sequences that make one training step; those of a step have the same length.
STEP = 64
END_ID = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary for the tokenizers library, which defines the ids.
DEFINITION = "byte_bpe_50k.json"
#: Word pieces of this vocabulary; possessive forms match the same pieces faster.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Runs on which the faster library would overflow its stack or take very long.
LONG_RUN = re.compile(r"\s{4096}|\S{4096}")
_loaded: dict[str, Encoder] = {}


class Encoder:
    """Token ids of texts, as the tokenizers library gives them without adding special tokens.

    Another library with the same vocabulary is faster, but can't take texts with very long runs.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.definition = os.path.join(folder, DEFINITION)
        with open(self.definition, encoding="utf-8") as text:
            special = {token["content"]: token["id"] for token in json.load(text)["added_tokens"]}
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.thorough: Tokenizer | None = None

    def encode(self, text: str) -> list[int]:
        if not LONG_RUN.search(text):
            return self.fast.encode(text, allowed_special="all")
        self.thorough = self.thorough or Tokenizer.from_file(self.definition)
        return self.thorough.encode(text, add_special_tokens=False).ids


def load_encoder(folder: str) -> Encoder:
    """The byte-level vocabulary in ``folder``, loaded once per process."""
    if folder not in _loaded:
        _loaded[folder] = Encoder(folder)
    return _loaded[folder]


class Packer:
    """Fills windows from pieces (length, document number, start in the document)."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers, self.longest = tiers, tiers[-1]
        self.waiting: list[tuple[int, int, int]] = []  # sorted, so by length

    def add(self, document: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        """Full windows of a long document; its rest waits."""
        whole = length - length % self.longest
        for start in range(0, whole, self.longest):
            yield [(self.longest, document, start)]
        if whole < length:
            insort(self.waiting, (length - whole, document, whole))

    def windows(self) -> Iterator[list[tuple[int, int, int]]]:
        """Pack what waits; pieces too few to fill a window of their tier go on waiting."""
        total = sum(length for length, _, _ in self.waiting)
        while self.waiting:
            size = self.tiers[bisect_left(self.tiers, self.waiting[-1][0])]
            if total < size:
                return
            total -= size
            yield self._fill(size)

    def rest(self) -> Iterator[list[tuple[int, int, int]]]:
        """The last, partly filled window, if any."""
        yield from self.windows()
        if self.waiting:
            yield self._fill(self.longest)

    def _fill(self, gap: int) -> list[tuple[int, int, int]]:
        window = []
        while gap and self.waiting:
            at = bisect_right(self.waiting, (gap + 1,)) - 1
            if at >= 0:
                piece = self.waiting.pop(at)
            else:  # nothing fits whole: the shortest piece gives its head
                length, document, start = self.waiting.pop(0)
                piece = (gap, document, start)
                insort(self.waiting, (length - gap, document, start + gap))
            window.append(piece)
            gap -= piece[0]
        return window


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize documents (doc_id, text) and pack them.

    Each document is its token ids and an end id. Returns one row per piece: doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset, window (the length that the sequence is
    padded to) and step (sequences of one window length that are trained on together). Every
    id is in exactly one piece. A null or empty text is its end id alone. A special token
    written in a text gives its own id. A repeated row is a further document. ``tokenizers`` is the folder of the vocabulary on
    every executor, by default that in TOKENIZER_DIR. An empty table gives no rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizers or os.environ["TOKENIZER_DIR"])
        first = TaskContext.get().partitionId() << 40
        packer, held, sequences = Packer(), {}, 0
        steps: dict[int, int] = {}
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step"]

        def rows(windows: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
            nonlocal sequences
            out = []
            for window in windows:
                used = sum(length for length, _, _ in window)
                size = used if used in TIERS else TIERS[-1]
                steps[size] = steps.get(size, -1) + 1
                step, offset = first + steps[size] // STEP * len(TIERS) + TIERS.index(size), 0
                for length, document, start in window:
                    doc_id, ids = held[document]
                    out.append((doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids), first + sequences, offset, size, step))
                    offset += length
                sequences += 1
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * len(names))], names=names)

        number = 0
        for batch, data, offsets in text_slices(batches, "text"):
            data, windows = data.tobytes(), []
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                ids = np.append(np.array(encoder.encode(data[start:end].decode()), "<u4"), np.uint32(END_ID)).astype("<u4")
                held[number] = doc_id, ids
                windows += packer.add(number, len(ids))
                number += 1
            windows += packer.windows()
            yield rows(windows)
            held = {document: held[document] for _, document, _ in packer.waiting}
        yield rows(list(packer.rest()))

    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window long, step long")
