"""Groups of spelling variants: words that differ by one letter, found through pivotal pairs of letters.

Every word has a prefix of its three rarest pairs and in it two pivots that don't overlap, so
one inserted, deleted or replaced letter spares one pivot.  Of two near words, the one whose
prefix ends with the rarer pair has that pivot within the other's prefix, at the same place but
for one letter.  The words also agree outside a short stretch, so the join is on the pivot and on
the letters before and after that stretch.  Words with the same key hence differ in a few
letters only, which keeps even the largest groups small.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from os.path import commonprefix
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.stored import stored

# Latin letters up to U+00FF, so that a word has one byte for each letter in Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
PREFIX = 3
COUNTED_WORDS = 200_000
LONG_WORD = 1_000
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n`` of every word of at least ``shortest`` letters that occurs at least ``least`` times."""
    pattern = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for body in batch.column(0):
                seen.update(pattern.findall((body.as_py() or "").translate(_LOWER)))
                if len(seen) >= COUNTED_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def pair_ranks(words: DataFrame) -> dict[bytes, int]:
    """Every pair of letters with its rank, the rarest first: at most 8,100 pairs of the 90 lower-case letters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                seen.update(map(str.__add__, word, word[1:]))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["pair", "n"])

    pairs = words.select("word").mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return {r["pair"].encode("latin-1"): rank for rank, r in enumerate(pairs.orderBy("n", "pair").collect())}


def prefix_and_pivots(word: bytes, ranks: dict[bytes, int]) -> tuple[set[int], tuple[int, int], int]:
    """The ranks of the rarest pairs, those of the two pivots among them, and the rank that the prefix ends with.

    The pivots are the two disjoint pairs with the lowest ranks in total: walking along the word, the
    best pivot so far is combined with each later place.
    """
    ranked = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranked)[PREFIX - 1]
    best, first, waiting = None, None, None
    for at, rank in enumerate(ranked):
        # ``first`` is the lowest rank that ends before this place, ``waiting`` that of the place before.
        mine = rank if rank <= last else None
        if mine is not None and first is not None and (best is None or first + mine < sum(best)):
            best = first, mine
        first, waiting = min((r for r in (first, waiting) if r is not None), default=None), mine
    return {rank for rank in ranked if rank <= last}, best, last


def stretches(length: int) -> list[tuple[int, int]]:
    """The stretches of a word of ``length`` that may hold the difference, longer in longer words so that no word has many."""
    step = 3 + length // 12
    return [(i, min(i + step, length)) for i in range(0, length, step)]


def keys_of(word: bytes, pairs: Iterable[int], longer: int = 0) -> set[int]:
    """Signed 64-bit keys of each pair with the letters outside each stretch, as in a near word that has ``longer`` letters more."""
    size = len(word) + longer
    outside = [(word[:start], word[end - longer:]) for start, end in stretches(size) if end - longer >= start]
    return {(crc32(left, pair) - (1 << 31)) << 32 | crc32(right, size) for left, right in outside for pair in pairs}


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    short, long = sorted((a, b), key=len)
    same = len(commonprefix((a, b)))
    return a != b and short[same + (len(a) == len(b)):] == long[same + 1:]


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of ``words`` that differ by one letter, once: ``a``, ``n_a``, ``b`` and ``n_b``."""
    ranks = pair_ranks(words)

    def keys(of_pivots: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, found, lasts = [], [], []
                for row, word in enumerate(batch.column(0).to_pylist()):
                    letters = word.encode("latin-1")
                    prefix, pivots, last = prefix_and_pivots(letters, ranks)
                    mine = set().union(*(keys_of(letters, pivots, longer) for longer in (-1, 0, 1))) if of_pivots else keys_of(letters, prefix)
                    found.extend(mine)
                    rows.extend([row] * len(mine))
                    lasts.extend([last] * len(mine))
                take = pa.array(rows, pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), batch.column(0).take(take), batch.column(1).take(take), pa.array(lasts, pa.int32())],
                                                 names=["key", "word", "n", "last"])
        return run

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())
            yield batch.filter(pa.array([len(a) <= LONG_WORD or one_letter_apart(a, b) for a, b in pairs], pa.bool_()))

    kind = "key long, word string, n long, last int"
    a = words.select("word", "n").mapInArrow(keys(True), kind).toDF("key", "a", "n_a", "last_a")
    b = words.select("word", "n").mapInArrow(keys(False), kind).toDF("key", "b", "n_b", "last_b")
    once = (F.col("last_a") < F.col("last_b")) | ((F.col("last_a") == F.col("last_b")) & (F.col("a") < F.col("b")))
    # Spark's distance takes time in the square of the length, so very long words are left to ``confirm``.
    likely = F.when(F.length("a") > LONG_WORD, True).otherwise(F.levenshtein("a", "b", 1) == 1)
    candidates = a.join(b, "key").where(once & likely).select("a", "n_a", "b", "n_b").distinct()
    return candidates.mapInArrow(confirm, candidates.schema)


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round doubles the steps taken.

    A form is more frequent than its variant, so chains are short and have an end.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not ahead.where("moved").isEmpty():
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return ahead.select("word", "root")


def group_variants(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, factor: int = 10) -> DataFrame:
    """Every word of the texts with the form that it is a variant of, and the root of its group.

    Words are runs of Latin letters, with only A-Z lower-cased, of at least ``shortest`` (4 or more)
    letters and ``least`` occurrences.  A word's ``form`` is the most frequent word that differs by one
    letter (ties: the first in code-point order) if it occurs at least ``factor`` (2 or more) times as often.
    ``root`` follows the forms to the last one and is the word itself without a form.  Also returned:
    ``n``, ``n_near`` (how many words differ by one letter) and ``form_n``.

    Null and empty texts have no words, repeated rows count again, other columns are ignored, and a
    table without words gives no rows.
    """
    if shortest < 4 or factor < 2:
        raise ValueError("shortest must be at least 4 and factor at least 2")
    words = stored(word_counts(docs, text, shortest, least), "words")
    links = near_words(words)
    both = links.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.struct(-F.col("n_b"), F.col("b").alias("word")).alias("other")),
                                          F.struct(F.col("b").alias("word"), F.struct(-F.col("n_a"), F.col("a").alias("word")).alias("other")))).alias("l"))
    near = both.groupBy("l.word").agg(F.count(F.lit(1)).alias("n_near"), F.min("l.other").alias("best")).select(
        "word", "n_near", F.col("best.word").alias("form"), (-F.col("best.col1")).alias("form_n"))
    is_form = F.col("form_n") >= factor * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")), "forms")
    roots = last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
