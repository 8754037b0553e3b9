"""Toxicity scores of texts restored from leetspeak, spacing and repetition.

A disguised span is read as a noisy channel: each character may stand for several letters, for
none, or repeat the one before.  A Viterbi search over that lattice finds the letters that a
character trigram model of the corpus likes best.  Letters set apart by spaces show no word
boundaries, so a second search places these where the commonest words result.  The document is
then scored on its words and the restored ones.

A word counts as a whole and by its first letters, so that inflected and compound words share
evidence.  Features are those whose document counts differ between the labels beyond chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.keyfilter import in_bitmap, key_bitmap
from deedflow.llm.language import BOUNDARY, gram_totals

FEATURES = 3_000
LEAST_EVIDENCE = 20.0
TRIGRAMS = 30_000
WORDS = 30_000
LONGEST_WORD = 30
STEMS = (4, 5, 6)
CACHED_WORDS = 200_000
# A task passes its counts on when it holds so many.
COUNTED_FEATURES = 1_000_000
# Letters that digits and signs stand for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Signs at the ends of a word that stand for no letter, and those that may.
SILENT, MARKS = "?.,;:*&%#-_'\"()", "!|+$"
SIGN_COST, KEPT_REPEAT_COST = -0.5, -1.0
UNSEEN_PAIR = math.log(0.1 / 10)
_WORD = re.compile(r"[^\W\d_]+")
_SPACED = re.compile(r"(?<!\S)\S(?: +\S){3,}(?!\S)")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$!|+.\-_*]+[^\W\d_]|^[0-9@$!|+]+[^\W\d_]|[^\W\d_][0-9@$!|+]+$|([^\W\d_])\1\1")


class LetterModel:
    """Log-probability of a letter after the two before it, and of words, for letters without word boundaries."""

    def __init__(self, trigrams: dict[int, int], words: dict[str, int]) -> None:
        total = sum(words.values()) + 1
        self.words, self.unknown = {word: math.log(n / total) for word, n in words.items()}, -math.log(total)
        before: defaultdict[int, int] = defaultdict(int)
        for gram, n in trigrams.items():
            before[gram >> 21] += n
        self.seen = {gram: math.log((n + 0.1) / (before[gram >> 21] + 10)) for gram, n in trigrams.items()}
        self.unseen = {pair: math.log(0.1 / (n + 10)) for pair, n in before.items()}

    def log(self, before: tuple[int, int], letter: int) -> float:
        pair = before[0] << 21 | before[1]
        found = self.seen.get(pair << 21 | letter)
        return self.unseen.get(pair, UNSEEN_PAIR) if found is None else found

    def split(self, letters: str) -> list[str]:
        """The likeliest words that ``letters`` join to; an unknown word is a tenth as likely with each letter more."""
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            best.append(max((best[start][0] + self.words.get(letters[start:end], self.unknown + (start - end) * math.log(10)), start)
                            for start in range(max(0, end - LONGEST_WORD), end)))
        found, end = [], len(letters)
        while end:
            start = best[end][1]
            found.append(letters[start:end])
            end = start
        return found


def readings(span: str) -> list[list[tuple[str, float]]]:
    """The lattice of a span: for each place, the letters it may stand for and their cost."""
    lattice: list[list[tuple[str, float]]] = []
    for run in re.finditer(r"(.)\1*", span, re.DOTALL):
        sign, length = run[1], len(run[0])
        if sign in LOOKALIKES:
            lattice += [[(letter, SIGN_COST) for letter in LOOKALIKES[sign]]]
        elif sign.isalpha():
            lattice.append([(sign, 0.0)] + [(sign * 2, KEPT_REPEAT_COST if length > 2 else 0.0)] * (length > 1))
    return lattice


def restore(span: str, model: LetterModel) -> str:
    """The likeliest letters of a disguised span."""
    best: dict[tuple[int, int], tuple[float, tuple]] = {(BOUNDARY, BOUNDARY): (0.0, ())}
    for choices in [*readings(span), [(chr(BOUNDARY), 0.0)]]:
        reached: dict[tuple[int, int], tuple[float, tuple]] = {}
        for state, (score, path) in best.items():
            for letters, cost in choices:
                at, total = state, score + cost
                for letter in map(ord, letters):
                    total += model.log(at, letter)
                    at = at[1], letter
                if at not in reached or total > reached[at][0]:
                    reached[at] = total, (path, letters)
        best = reached
    path, found = max(best.values(), key=lambda b: b[0])[1], []
    while path:
        path, letters = path
        found.append(letters)
    return "".join(reversed(found)).rstrip(chr(BOUNDARY))


def token_words(token: str, model: LetterModel) -> set[str]:
    """The words in a token without white space, and its letters restored if they look disguised.

    A mark at either end may stand for a letter or for itself, so both are read.
    """
    found, bare = set(_WORD.findall(token)), token.strip(SILENT)
    if _DISGUISED.search(bare):
        ends = {bare, bare.rstrip("!"), bare.rstrip(MARKS)}
        found.update(restore(t, model) for t in ends | {t.lstrip(MARKS) for t in ends} if _DISGUISED.search(t))
    return found


def spaced_words(text: str, model: LetterModel) -> set[str]:
    """Words whose letters are set apart by spaces."""
    return {word for m in _SPACED.finditer(text) for word in model.split(restore(m[0], model))}


def features_of(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)]


def _evidence(with_1: Column, with_0: Column, all_1: int, all_0: int) -> Column:
    """The log-likelihood ratio of a feature's document counts under the two labels."""
    share = (with_1 + with_0) / (all_1 + all_0)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    return 2 * (part(with_1, share * all_1) + part(with_0, share * all_0) + part(all_1 - with_1, (1 - share) * all_1) + part(all_0 - with_0, (1 - share) * all_0))


class Cache(dict):
    """The results of ``find`` by token; it starts anew when it's full."""

    def __init__(self, find: Callable[[str], object]) -> None:
        self.find = find

    def __missing__(self, token: str) -> object:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[token] = found = self.find(token)
        return found


class Classifier:
    """The probability of label 1 given the strongest feature for it."""

    def __init__(self, weights: dict[str, float], prior: float, letters: LetterModel) -> None:
        self.weights, self.prior, self.letters = weights, prior, letters
        self.seen = Cache(self.token)

    def strongest(self, words: set[str]) -> float:
        return max((self.weights.get(f, 0.0) for word in words for f in features_of(word)), default=0.0)

    def token(self, token: str) -> float:
        return self.strongest(token_words(token, self.letters))

    def score(self, text: str | None) -> float:
        low = (text or "").lower()
        most = max(map(self.seen.__getitem__, set(low.split())), default=0.0)
        return 1 / (1 + math.exp(-self.prior - max(most, 0.0, self.strongest(spaced_words(low, self.letters)))))


def _with_labels(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``label`` and ``text`` for each row of ``texts`` and row of ``known`` with the same ``id``.

    With many labels the join shuffles the texts, so most texts without a label are left out before it.
    """
    key = F.col("id").cast("string")
    return in_bitmap(texts, key_bitmap(known, key), "may_have_label", key).where("may_have_label").join(known, "id").select("label", "text")


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text") -> Classifier:
    """A classifier from all rows of ``labels`` (0 or 1); letters and words are counted over all of ``docs``.

    Without any labelled row every text gets 0.5.
    """
    grams = gram_totals(docs, text, F.lit("all")).where(F.col("gram") >= 1 << 42).orderBy(F.desc("n"), "gram").limit(TRIGRAMS).toPandas()
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    words = (docs.select(F.explode(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
             .groupBy("word").count().orderBy(F.desc("count"), "word").limit(WORDS).collect())
    letters = LetterModel(dict(zip(grams["gram"].tolist(), grams["n"].tolist())), {r["word"]: r["count"] for r in words})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many texts of each label have each feature, as partial sums; the empty feature is in every text."""
        seen, features = (Counter(), Counter()), Cache(lambda token: frozenset(f for word in token_words(token, letters) for f in features_of(word)))

        def sums() -> pa.RecordBatch:
            names = list(seen[0] | seen[1])
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *[pa.array([seen[k][n] for n in names], pa.int64()) for k in (1, 0)]], names=["feature", "with_1", "with_0"])

        for batch in batches:
            for mark, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                low = (body.as_py() or "").lower()
                apart = {f for word in spaced_words(low, letters) for f in features_of(word)}
                seen[mark].update(apart.union(("",), *map(features.__getitem__, set(low.split()))))
            if len(seen[0]) + len(seen[1]) > COUNTED_FEATURES:
                yield sums()
                seen[0].clear(), seen[1].clear()
        yield sums()

    labelled = _with_labels(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), known)
    counts = labelled.mapInArrow(count, "feature string, with_1 long, with_0 long").groupBy("feature").agg(F.sum("with_1").alias("with_1"), F.sum("with_0").alias("with_0")).persist()
    everything = counts.where("feature = ''").first()
    all_1, all_0 = (everything["with_1"], everything["with_0"]) if everything else (0, 0)
    weights = {}
    if all_1 and all_0:
        top = (counts.where("feature <> ''").where(F.col("with_1") * all_0 > F.col("with_0") * all_1)
               .withColumn("evidence", _evidence(F.col("with_1"), F.col("with_0"), all_1, all_0)).where(F.col("evidence") >= LEAST_EVIDENCE)
               .orderBy(F.desc("evidence"), "feature").limit(FEATURES).collect())
        weights = {r["feature"]: math.log((r["with_1"] + 0.5) / (all_1 + 1)) - math.log((r["with_0"] + 0.5) / (all_0 + 1)) for r in top}
    counts.unpersist()
    return Classifier(weights, math.log((all_1 + 0.5) / (all_0 + 0.5)), letters)


def score_toxicity(docs: DataFrame, model: Classifier, *carry: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score``, ``predicted`` (1 from score 0.5 on) and the ``carry`` columns.

    A null or empty text gets the score of a text without any feature.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())], names=["row", "score"])

    rows = docs.select(F.struct(F.col(doc_id).alias("id"), *carry).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType
    return rows.mapInArrow(run, f"row {kind.simpleString()}, score double").select(
        F.col("row.id").alias(doc_id), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *[F.col("row")[n].alias(n) for n in kind.names[1:]])
