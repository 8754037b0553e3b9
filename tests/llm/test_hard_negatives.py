"""Hard negatives of small made-up vectors against a plain search."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def _plain(rows, positives, negatives):
    kept = {i: (label, [math.floor(256 * np.float32(x).item()) for x in v]) for i, v, label, _ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a in (i for i in kept if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(kept[a][1], v)) for i, (_, v) in kept.items()}
        order = sorted(kept, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and kept[i][0] == kept[a][0]][:positives]:
            within = [i for i in order if kept[i][0] != kept[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(a, p, n, i, score[p], score[i]) for n, i in enumerate(within[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 7])
def test_equals_a_plain_search_with_ties_and_odd_rows(spark, block):
    rng = random.Random(1)
    vectors = [[rng.choice((-0.5, 0.1, 0.3, 0.7)) for _ in range(6)] for _ in range(12)]
    rows = [(i, rng.choice(vectors), rng.randrange(3), "x") for i in range(120)]
    rows += [(200, None, 1, "x"), (201, [0.1, None], 1, "x"), (202, [math.nan], 1, "x"), (203, [math.inf], 1, "x"), (204, vectors[0], None, None), (None, vectors[0], 1, "x"),
             (210, [0.7, 0.7], 1, "x"), (220, [], 2, "x"), (230, vectors[1] + [0.9], 0, "x")]
    df = spark.createDataFrame(rows + rows[:20], SCHEMA)
    got = hn.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4, block=block)
    want = _plain(rows, 3, 4)
    assert sorted(map(tuple, got.collect())) == want and want


def test_scores_are_exact_up_to_the_largest():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-300_000, 300_000, (5, 2500)), rng.integers(-300_000, 300_000, (7, 2500))
    assert (hn.exact_scores(a, b, hn.PRIMES) == a @ b.T).all()
    assert hn.LARGEST_SCORE * 2 < math.prod(hn.PRIMES)


def test_empty_table_and_components_that_are_too_large(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.mine_hard_negatives(empty, F.col("vec_id") == 0).collect() == []
    with pytest.raises(ValueError, match="too large"):
        hn.mine_hard_negatives(spark.createDataFrame([(0, [1e9], 1, "x")], SCHEMA), F.col("vec_id") == 0)
