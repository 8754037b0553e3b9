"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three characters, word ends
included) over all labelled documents.  A document's own most frequent n-grams are compared to each profile by
out-of-place distance: how far each n-gram is from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
UNKNOWN = "und"
BOUNDARY = 1
CHUNK_CHARS = 2_000_000


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str) -> np.ndarray:
    """All n-grams of one to three characters as integers, 21 bits a character; other than letters is a boundary."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, dtype=np.int64)
    c = np.where(letter, codes, BOUNDARY).astype(np.int64)
    c = np.concatenate([[BOUNDARY], c[letter | np.concatenate([[False], letter[:-1]])], np.full(int(letter[-1]), BOUNDARY)])
    pairs = c[:-1] << 21 | c[1:]
    return np.concatenate([c[c != BOUNDARY], pairs, pairs[:-1] << 21 | c[2:]])


def counted(grams: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in ascending order with their counts, or the sums of their weights."""
    order = None if weights is None else np.argsort(grams, kind="stable")
    grams = np.sort(grams) if order is None else grams[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.empty(0, dtype=np.int64)
    if order is None:
        return grams[starts], np.diff(np.append(starts, len(grams)))
    return grams[starts], np.add.reduceat(weights[order], starts) if len(starts) else weights


def ranked(text: str, most: int = PROFILE) -> np.ndarray:
    """The text's most frequent n-grams, the commonest first; ties go by the n-gram."""
    grams, counts = counted(ngrams(text))
    return grams[np.argsort(-counts, kind="stable")[:most]]


def gram_totals(docs: DataFrame, text: str, group: Column) -> DataFrame:
    """``lang``, ``gram`` and ``n``: how often each n-gram is in the texts of each value of ``group``, which may not be null.

    N-grams are counted in each task and added up by Spark.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def add(name: str) -> None:
            grams, counts = counted(np.concatenate(waiting.pop(name)))
            old = totals.get(name, (grams[:0], counts[:0]))
            totals[name] = counted(np.concatenate([old[0], grams]), np.concatenate([old[1], counts]))

        chars = 0
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.setdefault(name, []).append(ngrams(body.as_py()))
                chars += len(waiting[name][-1])
                if chars > CHUNK_CHARS:
                    for each in list(waiting):
                        add(each)
                    chars = 0
        for each in list(waiting):
            add(each)
        for name, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(counts, pa.int64())],
                                             names=["lang", "gram", "n"])

    rows = docs.where(F.col(text).isNotNull()).select(group.alias("lang"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def language_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", most: int = PROFILE) -> dict[str, np.ndarray]:
    """The profile of each language: its ``most`` commonest n-grams over all texts of ``docs`` with a language.

    The driver gets ``most`` rows a language.
    """
    totals = gram_totals(docs.where(F.col(lang).isNotNull()), text, F.col(lang))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= most).toPandas().sort_values(["lang", "place"])
    return {name: rows["gram"].to_numpy(dtype=np.int64) for name, rows in top.groupby("lang")}


class Profiles:
    """Ranks of all profile n-grams by language, for comparing one document with every profile at once."""

    def __init__(self, profiles: dict[str, np.ndarray], most: int = PROFILE) -> None:
        self.names, self.most = sorted(profiles), most
        self.grams = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *profiles.values()]))
        self.ranks = np.full((len(self.names), len(self.grams) + 1), -1, dtype=np.int64)
        for row, name in zip(self.ranks, self.names):
            row[np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its closeness, from 0 to 1; ``und`` without letters or profiles."""
        top = ranked(text or "", self.most)
        if not len(top) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[:, at]
        away = np.where(ranks < 0, self.most, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(away.argmin())
        return self.names[best], 1 - float(away[best]) / (self.most * len(top))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], *carry: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` and the ``carry`` columns.

    The whole text is read.  A null text or one without a letter is ``und`` with score 0.  Ties
    go to the first language by name.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles)
        for batch in batches:
            found = [known.predict(body.as_py()) for body in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             names=["row", "lang_pred", "score"])

    rows = docs.select(F.struct(F.col(doc_id).alias("id"), *carry).alias("row"), F.col(text).alias("text"))
    out = rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
    names = rows.schema["row"].dataType.names[1:]
    return out.select(F.col("row.id").alias(doc_id), "lang_pred", "score", *[F.col("row")[n].alias(n) for n in names])


def drop_unidentified(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` without the rows whose language is ``und``; all columns stay.

    Without any profile no language can be told, so only rows without a letter go.
    """
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles)
        identified = (lambda body: known.predict(body)[0] != UNKNOWN) if profiles else (lambda body: any(map(str.isalpha, body or "")))
        for batch in batches:
            yield batch.filter(pa.array([identified(body.as_py()) for body in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
