"""Document likelihood under a word model backed by a subword lattice.

A word's probability adds up all ways to cut it into pieces of an existing subword vocabulary.
The pieces' unigram probabilities come from the training texts.  A word seen in training is
one more arc across its whole lattice, weighted by its discounted count; the mass that discounting
frees goes to the pieces.

Word counts live in a table.  Words that make up at least one in ``COMMON`` of all tokens, of
which there are at most ``COMMON``, are looked up inside the tasks; only rarer words are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.packing import Encoder
from deedflow.llm.stored import stored

COMMON = 50_000
DISCOUNT = 0.75
END = b""
LONGEST_PIECE = 16
HELD_WORDS = 400_000
TINY = 1e-200


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, and the end token."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def word_key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


class Lattice:
    """Marginal probability of a word over all its segmentations."""

    def __init__(self, pieces: dict[bytes, float], stop: float) -> None:
        self.pieces, self.stop = pieces, math.log10(stop)

    def log10(self, word: bytes) -> float:
        """Forward recursion over the word's bytes; sums are kept in range by moving their scale into a logarithm."""
        text, get, scale = b" " + word, self.pieces.get, 0.0
        sums = [1.0]
        for end in range(1, len(text) + 1):
            total = 0.0
            for start in range(max(0, end - LONGEST_PIECE), end):
                p = get(text[start:end])
                if p:
                    total += sums[start] * p
            sums.append(total)
            if total < TINY:
                recent = max(0, end - LONGEST_PIECE)
                sums[recent:] = [s / TINY for s in sums[recent:]]
                scale += math.log10(TINY)
        return math.log10(sums[-1]) + scale + self.stop


def log10_sum(*logs: float | None) -> float:
    """The logarithm of a sum from those of its terms, whose size may be out of a number's range; without any term 0."""
    known = [x for x in logs if x is not None]
    most = max(known, default=0.0)
    return most + math.log10(sum(10 ** (x - most) for x in known) or 1.0)


def _counts(docs: DataFrame, text: str, training: Column) -> DataFrame:
    """``key``, ``word`` and ``n``, its count in training texts, for every word of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(map(word_key, seen), pa.int64()), pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                              names=["key", "word", "n"])

        for batch in batches:
            for body, learn in zip(batch.column(0), batch.column(1).to_pylist()):
                words = words_of(body.as_py())
                seen.update(words if learn else dict.fromkeys(words, 0))
                if len(seen) > HELD_WORDS:
                    yield table()
                    seen.clear()
        yield table()

    rows = docs.select(F.col(text).alias("text"), training.alias("learn")).mapInArrow(count, "key long, word binary, n long")
    return rows.groupBy("key").agg(F.min("word").alias("word"), F.sum("n").alias("n"))


def _lattice(words: DataFrame, ranks: bytes) -> Lattice:
    """Piece probabilities from the vocabulary's own segmentation of every distinct training word.

    Each word counts once, as the pieces are there for unseen words, which are like the rare ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, totals = Encoder(ranks), np.zeros(1 << 17)
        for batch in batches:
            ids = [np.frombuffer(encoder.encode(" " + w.as_py().decode("utf-8", "replace")), dtype="<u4") for w in batch.column(0)]
            if ids:
                totals += np.bincount(np.concatenate(ids), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used], pa.float64())], names=["id", "n"])

    known = words.where("n > 0 and length(word) > 0")
    found = known.select("word").mapInArrow(count, "id long, n double").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(found["id"], found["n"]))
    pieces = {piece: counts.get(i, 0.0) + (len(piece) == 1) for piece, i in Encoder(ranks).bpe._mergeable_ranks.items() if len(piece) <= LONGEST_PIECE}
    ends = known.count() + 1
    total = sum(pieces.values()) + ends
    return Lattice({piece: n / total for piece, n in pieces.items() if n}, ends / total)


def score_documents(docs: DataFrame, training: Column, ranks_file: str, *carry: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and the ``carry`` columns.

    ``training`` marks the rows to learn from.  ``score`` is the text's log10 probability, its end
    included; ``base_score`` that of a word model with one added to each count.  A null text is
    empty.  Rows that repeat id, text and ``carry`` are scored each.
    """
    ranks = Path(ranks_file).read_bytes()
    words = stored(_counts(docs, text, training), "word-counts")
    total, distinct = (int(x or 0) for x in words.where("n > 0").agg(F.sum("n"), F.count(F.lit(1))).first())
    lattice = _lattice(words, ranks)
    base_of_none = math.log10(total + distinct + 1)
    free = math.log10(max(DISCOUNT * distinct, 1) / max(total, 1))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for word, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                counted = math.log10((n - DISCOUNT) / total) if n else None
                spelled = free + lattice.log10(word) if word else None
                found.append(log10_sum(counted, spelled))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.float64())], names=["key", "c", "p"])

    scored = stored(words.mapInArrow(scores, "key long, c long, p double"), "word-scores")
    common = scored.where(F.col("c") >= max(1, total / COMMON)).toPandas()
    table = {int(k): (int(c), float(p)) for k, c, p in common.itertuples(index=False)}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[int, float] | None] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, own, keys, words_, times = batch.slice(start, 500), [], [], [], []
                for key, body in zip(part.column(0).to_pylist(), part.column(2)):
                    found = Counter(words_of(body.as_py()))
                    tokens = n_known = 0
                    base = p = 0.0
                    for word, n in found.items():
                        tokens += n
                        if word in known:
                            entry = known[word]
                        else:
                            entry = table.get(word_key(word))
                            if entry:
                                known[word] = entry
                        if entry:
                            n_known += n
                            base += n * math.log10(entry[0] + 1)
                            p += n * entry[1]
                        else:
                            keys.append(key)
                            words_.append(word_key(word))
                            times.append(n)
                    own.append((tokens, n_known, base - tokens * base_of_none, p))
                rare = len(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([part.column(0), pa.array(keys, pa.int64())]), pa.concat_arrays([part.column(1), pa.nulls(rare, part.column(1).type)]),
                     pa.array([None] * len(own) + words_, pa.int64()), pa.array([1] * len(own) + times, pa.int64()),
                     *[pa.array([o[k] for o in own] + [0] * rare, kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64()))]],
                    names=["row_key", "row", "key", "times", "n_tokens", "n_known", "base", "p"])

    row = F.struct(F.col(doc_id).alias("id"), *carry)
    rows = docs.select(F.xxhash64(row, text).alias("row_key"), row.alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType
    parts = stored(rows.mapInArrow(look_up, f"row_key long, row {kind.simpleString()}, key long, times long, n_tokens long, n_known long, base double, p double"), "document-words")
    rare = (parts.where("key is not null").select("row_key", "key", "times").join(scored.where(F.col("c") < max(1, total / COMMON)), "key")
            .groupBy("row_key").agg(F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                                    F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("more_base"), F.sum(F.col("times") * F.col("p")).alias("more_p")))
    # Rows that repeat share a key, so their rare words were added up once for each.
    own = parts.where("key is null").groupBy("row_key").agg(F.first("row").alias("row"), F.count(F.lit(1)).cast("int").alias("copies"), *[F.first(c).alias(c) for c in ("n_tokens", "n_known", "base", "p")])
    more = lambda c: F.coalesce(F.col(c) / F.col("copies"), F.lit(0.0))
    out = own.join(rare, "row_key", "left").withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return out.select(F.col("row.id").alias(doc_id), "n_tokens", (F.col("n_known") + more("more_known")).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                      (F.col("base") + more("more_base")).alias("base_score"), (F.col("p") + more("more_p")).alias("score"), *[F.col("row")[n].alias(n) for n in kind.names[1:]])
