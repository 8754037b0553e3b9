"""Text quality by a generalised additive model with pairwise interactions.

Each measure of a text has a lookup table from its bins to a part of the score, and a few pairs of
measures have tables of their own, so a score is a sum of looked-up parts that can be read off and
checked.  The tables are learned by boosting in turns: every step fits one shallow tree to what the
others leave unexplained and adds it to one table.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("log of characters", "letters", "capitals among letters", "digits", "punctuation", "symbols", "letters in a word", "distinct words",
            "commonest word", "words in a line", "repeated lines", "lines that end a sentence", "words that end in punctuation")
SAMPLE_ROWS = 20_000
BINS = 32
PAIRS = 6
ROUNDS = 150
PATIENCE = 15
RATE = 0.1
SHRINKAGE = 2.0
# The kinds of characters told apart: other, lower-case or uncased letter, capital, digit, punctuation, symbol, white space.
_KINDS = {"Lu": 2, "Lt": 2, "L": 1, "M": 1, "N": 3, "P": 4, "S": 5, "Z": 6}


@lru_cache(1)
def _kind_of() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        kinds[code] = _KINDS.get(category) or _KINDS.get(category[0], 0)
    return kinds


def measure(text: str | None) -> list[float]:
    """The values of ``MEASURES`` over the whole text; null counts as empty."""
    text = text or ""
    _, plain, capitals, digits, punctuation, symbols, _ = np.bincount(_kind_of()[np.frombuffer(text.encode("utf-32-le"), np.uint32)], minlength=7).tolist()
    letters, size, words = plain + capitals, len(text) or 1, text.split()
    lines, n = [line for line in text.split("\n") if line], len(words) or 1
    counts = Counter(words)
    return [math.log1p(len(text)), letters / size, capitals / (letters or 1), digits / size, punctuation / size, symbols / size, letters / n, len(counts) / n,
            max(counts.values(), default=0) / n, n / (len(lines) or 1), 1 - len(set(lines)) / (len(lines) or 1),
            sum(line.rstrip()[-1:] in ".!?" for line in lines) / (len(lines) or 1), sum(count for word, count in counts.items() if not word[-1].isalnum()) / n]


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SHRINKAGE)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """The value of each bin under the best tree of ``depth`` over the bins' gradients and curvatures."""
    if depth and len(g) > 1:
        left_g, left_h = g.cumsum()[:-1], h.cumsum()[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gain.argmax()) + 1
        return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + SHRINKAGE))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's table into four parts: its gain and the value of each cell."""
    def parts(m: np.ndarray) -> list[np.ndarray]:
        corner = m.cumsum(0).cumsum(1)
        low, top, left, all_ = corner[:-1, :-1], corner[:-1, -1:], corner[-1:, :-1], corner[-1, -1]
        return [low, top - low, left - low, all_ - top - left + low]

    if min(g.shape) < 2:
        return 0.0, np.zeros_like(g)
    sums = list(zip(parts(g), parts(h)))
    gain = sum(_gain(a, b) for a, b in sums)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, c, d = (x[i, j] / (y[i, j] + SHRINKAGE) for x, y in sums)
    cells = np.empty_like(g)
    cells[:i + 1, :j + 1], cells[:i + 1, j + 1:], cells[i + 1:, :j + 1], cells[i + 1:, j + 1:] = a, b, c, d
    return float(gain[i, j]), cells


class AdditiveModel:
    """Lookup tables for measures and pairs of measures, learned from ``values`` and their 0 or 1 ``marks``."""

    def __init__(self, values: np.ndarray, marks: np.ndarray) -> None:
        self.base = math.log((marks.sum() + 0.5) / ((1 - marks).sum() + 0.5))
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(column) else np.zeros(0) for column in values.T]
        self.tables: dict[tuple[int, ...], np.ndarray] = {}
        if 0 < marks.sum() < len(marks):
            bins = self._bins(values)
            self._boost(bins, marks, [(i,) for i in range(len(self.edges))])
            gradient, curvature = self._slopes(bins, marks)
            ranked = sorted(combinations(range(len(self.edges)), 2), key=lambda pair: -_quadrants(*self._sums(bins, pair, gradient, curvature))[0])
            self._boost(bins, marks, ranked[:PAIRS])

    def _bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, values.T)])

    def _total(self, bins: np.ndarray) -> np.ndarray:
        return self.base + sum((table[tuple(bins[list(which)])] for which, table in self.tables.items()), np.zeros(bins.shape[1]))

    def _slopes(self, bins: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-self._total(bins)))
        return marks - chance, chance * (1 - chance)

    def _sums(self, bins: np.ndarray, which: tuple[int, ...], *weights: np.ndarray) -> list[np.ndarray]:
        """``weights`` summed over the cells of the table for ``which``."""
        shape = [len(self.edges[i]) + 1 for i in which]
        cell = np.ravel_multi_index(tuple(bins[list(which)]), shape)
        return [np.bincount(cell, w, math.prod(shape)).reshape(shape) for w in weights]

    def _boost(self, bins: np.ndarray, marks: np.ndarray, tables: list[tuple[int, ...]]) -> None:
        """Add trees to each of ``tables`` in turn; every fifth row only tells when to stop."""
        self.tables |= {which: np.zeros([len(self.edges[i]) + 1 for i in which]) for which in tables}
        kept = np.arange(len(marks)) % 5 == 4
        learn, total = ~kept, self._total(bins)
        best, best_round, best_tables = math.inf, 0, dict(self.tables)
        for turn in range(ROUNDS):
            loss = np.logaddexp(0, np.where(marks == 1, -total, total))[kept].sum()
            if loss < best:
                best, best_round, best_tables = loss, turn, {which: table.copy() for which, table in self.tables.items()}
            elif turn - best_round > PATIENCE:
                break
            for which in tables:
                chance = 1 / (1 + np.exp(-total))
                g, h = self._sums(bins, which, (marks - chance) * learn, chance * (1 - chance) * learn)
                step = RATE * (_tree(g, h) if len(which) == 1 else _quadrants(g, h)[1])
                self.tables[which] += step
                total += step[tuple(bins[list(which)])]
        self.tables = best_tables

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of mark 1 for each row of measures."""
        return 1 / (1 + np.exp(-self._total(self._bins(values))))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """A model from at most ``sample_rows`` of the rows of ``labels`` (0 or 1), chosen by a hash of their id.

    With labels of one kind only, or none, all texts get the same score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([measure(t.as_py()) for t in batch.column(2)], pa.list_(pa.float64()))], names=["id", "mark", "measures"])

    sample = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("mark"))
              .orderBy(F.xxhash64("id"), "mark").limit(sample_rows))
    # At most sample_rows ids, so the sample can always be broadcast.
    known = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id").select(F.xxhash64("id").alias("id"), "mark", "text")
    rows = known.mapInArrow(run, "id long, mark int, measures array<double>").orderBy("id", "mark", "measures").limit(sample_rows).collect()
    return AdditiveModel(np.array([r["measures"] for r in rows]).reshape(-1, len(MEASURES)), np.array([r["mark"] for r in rows], float))


def score_quality(docs: DataFrame, model: AdditiveModel, *carry: Column, threshold: float = 0.3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and the ``carry`` columns.

    Whole texts are measured; null counts as empty text, which gets a score like any other.  Repeated
    rows get the same score, and an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([measure(t.as_py()) for t in batch.column(1)]).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values), pa.float64())], names=["row", "score"])

    rows = docs.select(F.struct(F.col(doc_id).alias("id"), *carry).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType
    return rows.mapInArrow(run, f"row {kind.simpleString()}, score double").select(
        F.col("row.id").alias(doc_id), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *[F.col("row")[n].alias(n) for n in kind.names[1:]])
