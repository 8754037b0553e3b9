"""Packing tokenised documents into fixed windows by the sum-of-squares rule.

Each task packs its own documents in one pass.  A level array counts the partly filled windows
at every fill level; a piece goes to the level (or to a new window) where the sum of the squared
counts grows least.  Documents longer than a window give full windows first.  A short queue of
pieces is held back until the task's end, when they are cut to fill the windows that are still
open, so that a task leaves at most one window with room.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import deque
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 1024
END_ID = 0
# The split pattern that belongs to the byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the split pattern knows it, which leaves out the four separators below the space.
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{10000,}")


class Encoder:
    """Texts to token ids as little-endian 32-bit bytes."""

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        known = {base64.b64decode(a): int(b) for a, b in pairs}
        self.bpe = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        self.unsplit = tiktoken.Encoding("gaps", pat_str="(?s:.+)", mergeable_ranks=known, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of a text; very long gaps, which the split pattern can't search, are one piece without their last character."""
        ids, at = [], 0
        for gap in _LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            ids += self.bpe.encode_ordinary(text[at : gap.start()]) + self.unsplit.encode_ordinary(text[gap.start() : end])
            at = end
        return np.array(ids + self.bpe.encode_ordinary(text[at:]), dtype="<u4").tobytes()


class Packer:
    """Windows of ``size`` ids that are filled online; ``placed`` gets (piece, window, offset)."""

    def __init__(self, size: int) -> None:
        self.size, self.windows, self.free = size, 0, 0
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[int]] = [[] for _ in range(size)]

    def place(self, length: int) -> tuple[int, int]:
        """The window and offset for a piece of ``length``, at most a window long."""
        below = self.counts[: self.size - length + 1]
        # A window that goes from level h to h + length adds 2 (N[h + length] - N[h] + 1) to the sum of squares.
        growth = np.where(below > 0, 2 * (self.counts[length:] - below + 1), np.iinfo(np.int64).max)
        if below[-1]:
            growth[-1] -= 1  # a full window is no longer counted
        growth[0] = 2 * self.counts[length] + 1
        level = int(growth[1:].argmin()) + 1 if length < self.size else 0
        if level and growth[level] <= growth[0]:
            window = self.take(level)
        else:
            level, window = 0, self.windows
            self.windows += 1
            self.free += self.size
        self.put(window, level + length)
        self.free -= length
        return window, level

    def take(self, level: int) -> int:
        self.counts[level] -= 1
        return self.open[level].pop()

    def put(self, window: int, level: int) -> None:
        if level < self.size:
            self.counts[level] += 1
            self.open[level].append(window)

    def fill(self, length: int) -> tuple[int, int, int]:
        """Window, offset and length of a first part of a piece that may be cut: as much as the fullest open window takes."""
        levels = np.flatnonzero(self.counts)
        if not len(levels):
            window, level = self.windows, 0
            self.windows += 1
            self.free += self.size
        else:
            level = int(levels[-1])
            window = self.take(level)
        part = min(length, self.size - level)
        self.put(window, level + part)
        self.free -= part
        return window, level, part


def pack(docs: Iterator[tuple[object, bytes]], size: int = WINDOW) -> Iterator[tuple]:
    """Place each document's ids; yields (doc, start, length, crc32, doc length, window, offset)."""
    packer, queue, held = Packer(size), deque(), 0

    def row(piece: tuple, skip: int, length: int, window: int, offset: int) -> tuple:
        doc, start, ids, total = piece
        return doc, start + skip, length, zlib.crc32(ids[4 * skip : 4 * (skip + length)]), total, window, offset

    for doc, ids in docs:
        total = len(ids) // 4
        for start in range(0, total, size):
            part = ids[4 * start : 4 * (start + size)]
            queue.append((doc, start, part, total))
            held += len(part) // 4
        while queue and held - len(queue[0][2]) // 4 > packer.free + size:
            piece = queue.popleft()
            length = len(piece[2]) // 4
            held -= length
            yield row(piece, 0, length, *packer.place(length))
    for piece in queue:
        skip, length = 0, len(piece[2]) // 4
        while skip < length:
            window, offset, part = packer.fill(length - skip)
            yield row(piece, skip, part, window, offset)
            skip += part


def pack_documents(docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per piece: which ids of which document lie where in which window.

    ``ranks_file`` is a byte-level BPE vocabulary as ranks; it is read once, by the caller's
    process.  A document is its text's ids and then id 0, so a null or empty text is that one id.
    ``start`` and ``length`` count ids of the document, ``doc_tokens`` is its length,
    ``offset`` the place in window ``sequence_id``, ``ids_crc32`` the checksum of the piece's
    ids as little-endian 32-bit numbers.  Repeated rows are packed each; other columns are not
    returned.
    """
    ranks = Path(ranks_file).read_bytes()
    end = np.array([END_ID], dtype="<u4").tobytes()
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = Encoder(ranks), TaskContext.get().partitionId() << 33

        def documents() -> Iterator[tuple[object, bytes]]:
            for batch in batches:
                for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield key, encoder.encode(body.as_py()) + end

        def table(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found))
            columns[5] = [first + w for w in columns[5]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", *names])

        found: list[tuple] = []
        for piece in pack(documents(), window):
            found.append(piece)
            if len(found) == 20_000:
                yield table(found)
                found = []
        if found:
            yield table(found)

    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{n} long" for n in names)).withColumnRenamed("doc_id", doc_id)
