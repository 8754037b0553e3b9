"""The additive quality model: its measures, its trees and its scores of small made-up texts."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from deedflow.llm import quality


def test_measures_of_a_text_by_hand():
    found = dict(zip(quality.MEASURES, quality.measure("Ab cd. ab\nAb cd. ab\n12 $")))
    assert found["letters"] == pytest.approx(12 / 24)
    assert found["capitals among letters"] == pytest.approx(2 / 12)
    assert found["digits"] == pytest.approx(2 / 24) and found["symbols"] == pytest.approx(1 / 24)
    assert found["distinct words"] == pytest.approx(5 / 8) and found["commonest word"] == pytest.approx(2 / 8)
    assert found["repeated lines"] == pytest.approx(1 / 3) and found["lines that end a sentence"] == 0
    assert found["words that end in punctuation"] == pytest.approx(3 / 8)
    assert quality.measure(None) == quality.measure("")


def test_quadrant_cut_equals_trying_all_cuts():
    rng = np.random.default_rng(3)
    g, h = rng.normal(size=(5, 4)), rng.uniform(0.1, 1, (5, 4))
    best = max(sum(a.sum() ** 2 / (b.sum() + quality.SHRINKAGE) for a, b in [(g[:i, :j], h[:i, :j]), (g[:i, j:], h[:i, j:]), (g[i:, :j], h[i:, :j]), (g[i:, j:], h[i:, j:])])
               for i, j in product(range(1, 5), range(1, 4)))
    assert quality._quadrants(g, h)[0] == pytest.approx(best)


def test_a_pair_table_learns_what_no_single_measure_tells():
    rng = np.random.default_rng(5)
    values = rng.uniform(size=(2000, len(quality.MEASURES)))
    marks = ((values[:, 0] > 0.5) == (values[:, 1] > 0.5)).astype(float)
    model = quality.AdditiveModel(values[:1500], marks[:1500])
    assert (0, 1) in model.tables
    assert ((model.score(values[1500:]) >= 0.5) == (marks[1500:] == 1)).mean() > 0.9


def test_scores_of_texts_left_out_and_of_odd_rows(spark):
    # Made-up texts: prose against rows of signs.
    docs = [(i, f"This is the plain sentence number {i}. It ends here." if i % 2 else f"$$$ ### {i} ### $$$ %%%", "x") for i in range(400)]
    odd = [(1000, None, "x"), (1001, "", "x"), (1001, "", "x"), (None, "No id at all.", None), (1002, "Word " * 200_000, "x")]
    df = spark.createDataFrame(docs + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5, None), (None, 1), (5, 7)], "doc_id long, quality int")
    got = quality.score_quality(df, quality.train(df, labels)).collect()
    assert len(got) == 405 and all(0 <= r["score"] <= 1 for r in got)
    assert all(r["predicted"] == r["doc_id"] % 2 for r in got if r["doc_id"] is not None and 300 <= r["doc_id"] < 400)
    assert len({r["score"] for r in got if r["doc_id"] in (1000, 1001)}) == 1


def test_labels_of_one_kind_none_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, "d")], "doc_id long, text string")
    for rows in ([], [(1, 1)]):
        scores = {r["score"] for r in quality.score_quality(df, quality.train(df, spark.createDataFrame(rows, "doc_id long, quality int"))).collect()}
        assert len(scores) == 1
    none = df.where("false")
    assert quality.score_quality(none, quality.train(none, spark.createDataFrame([], "doc_id long, quality int"))).collect() == []
