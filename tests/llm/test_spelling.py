"""Spelling variants of small made-up texts against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from deedflow.llm import spelling


def _differ_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1:])


def _by_all_pairs(texts, shortest, least, factor):
    counts = Counter(w for t in texts for w in t.split())
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in words if _differ_by_one(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= factor * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return sorted((w, form.get(w) or "", root(w), n, len(near[w]), words[form[w]] if w in form else 0) for w, n in words.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparing_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.choice((4, 5, 6, 13, 30))))
        texts.append(" ".join([word] * rng.choice((1, 30, 400))))
        for _ in range(12):
            at, kind = rng.randrange(len(word) + 1), rng.randrange(3)
            other = word[:at] + ("" if kind == 0 else rng.choice("abé")) + word[at + (kind < 2):]
            texts.append(" ".join([other] * rng.choice((1, 2, 3, 30))))
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = sorted((r[0], r[1] or "", r[2], r[3], r[4], r[5] or 0) for r in spelling.group_variants(df, shortest=4, least=2, factor=3).collect())
    assert got == _by_all_pairs(texts, 4, 2, 3)
    assert any(row[1] and row[2] != row[1] for row in got)


def test_only_latin_letters_make_words_and_only_a_to_z_is_lowered(spark):
    texts = ["Strasse-STRASSE 12strasse", "Écoles École's écoles", None, "", "short " * 9, "ÉcoleSX écolesx"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["word"]: r["n"] for r in spelling.group_variants(df, least=1).collect()} == {"strasse": 3, "Écolesx": 1, "écolesx": 1}


def test_very_long_words_and_no_words(spark):
    long = "ab" * 100_000
    df = spark.createDataFrame([(long,), (long,), (long[:-1],), (long[:-1],)], "text string")
    assert {(len(r["word"]), r["n_near"]) for r in spelling.group_variants(df).collect()} == {(200_000, 1), (199_999, 1)}
    assert spelling.group_variants(df.where("false")).collect() == []


def test_pivots_are_the_disjoint_pairs_with_the_lowest_ranks():
    rng = random.Random(4)
    for _ in range(300):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(4, 12))).encode()
        pairs = [bytes([x, y]) for x in b"abc" for y in b"abc"]
        rng.shuffle(pairs)
        ranks = {pair: i for i, pair in enumerate(pairs)}
        prefix, pivots, last = spelling.prefix_and_pivots(word, ranks)
        ranked = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
        places = [i for i, rank in enumerate(ranked) if rank in prefix]
        assert len(places) >= 3 and max(prefix) == last and set(pivots) <= prefix
        assert sum(pivots) == min(ranked[i] + ranked[j] for i in places for j in places if j - i >= 2)
