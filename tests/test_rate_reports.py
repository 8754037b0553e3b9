"""Exact percentiles and the price-per-square-metre reports built on them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from deedflow.operators.assemble import derive_period
from deedflow.operators.quantiles import exact_percentile, sortable_key
from deedflow.plans import jobs
from deedflow.plans.jobs import rate_summary
from deedflow.plans.transactions import DeedRun


def _built_values(spark):
    """Groups with ties, signed zeros, negatives, nulls, a null key, one row, and one hot group."""
    rnd = random.Random(11)
    rows = [("hot", 1, rnd.choice([rnd.uniform(1e3, 1e6), 12345.5, -3.25, 0.0, -0.0, 1e-300]))
            for _ in range(5000)]
    for g in range(40):
        rows += [(f"g{g}", g % 3, rnd.choice([rnd.gauss(0, 1e4), 7.0, None])) for _ in range(rnd.randint(1, 9))]
    rows += [(None, 2, 5.0), (None, 2, 1.0), ("only_nulls", 0, None), ("one", 0, 42.0),
             ("pair", 0, 1.0), ("pair", 0, 2.0), ("same", 0, 3.5), ("same", 0, 3.5), ("same", 0, 3.5)]
    return spark.createDataFrame(rows, "a string, b int, v double")


def test_sortable_key_orders_like_values(spark):
    values = [-1e300, -2.0, -1.0, -1e-300, -0.0, 0.0, 1e-300, 1.0, 1.5, 2.0, 1e300]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.v for r in df.orderBy(sortable_key(F.col("v"))).collect()]
    assert got == sorted(values)


@pytest.mark.parametrize("p", [0.5, 0.0, 1.0, 0.37])
def test_exact_percentile_equals_spark_percentile(spark, p):
    df = _built_values(spark)
    got = {(r.a, r.b): r.pct for r in exact_percentile(df, ["a", "b"], "v", p, name="pct").collect()}
    want = {(r.a, r.b): r.pct for r in df.groupBy("a", "b").agg(F.percentile("v", p).alias("pct")).collect()
            if r.pct is not None}
    assert got == want
    assert ("only_nulls", 0) not in got


def test_exact_percentile_small_cases(spark):
    df = _built_values(spark)
    got = {(r.a, r.b): r.m for r in exact_percentile(df, ["a", "b"], "v", name="m").collect()}
    assert got[("one", 0)] == 42.0
    assert got[("pair", 0)] == 1.5
    assert got[("same", 0)] == 3.5
    assert got[(None, 2)] == 3.0


def _brute_rates(sales, groups):
    price = F.col("consideration_amt").cast("double")
    area = F.col("net_carpet_area_sqmt")
    rate = F.when((price > 0) & (area > 0), price / area)
    return sales.groupBy(*groups).agg(F.count(F.lit(1)).alias("sales"), F.count(rate).alias("rated"),
                                      F.percentile(rate, 0.5).alias("median_rate"))


def _as_dict(df, groups):
    return {tuple(r[g] for g in groups): (r.sales, r.rated, r.median_rate) for r in df.collect()}


def test_village_and_project_rates_match_plain_aggregates(spark, odd):
    linked = derive_period(DeedRun(spark, odd).linked)
    unlinked = linked.where(F.col("index").isNull() & F.col("igr_village").isNotNull() & F.col("quarter").isNotNull())
    village = jobs.village_rate_by_quarter(spark, odd)
    assert village.columns == ["igr_village", "quarter", "sales", "rated", "median_rate"]
    assert _as_dict(village, ["igr_village", "quarter"]) == _as_dict(_brute_rates(unlinked, ["igr_village", "quarter"]),
                                                                     ["igr_village", "quarter"])
    projects = linked.where(F.col("index").isNotNull() & F.col("quarter").isNotNull())
    assert _as_dict(jobs.project_rate_by_quarter(spark, odd), ["index", "quarter"]) == \
        _as_dict(_brute_rates(projects, ["index", "quarter"]), ["index", "quarter"])


def test_review_queue_against_plain_rules(spark):
    from deedflow.operators.sales import review_queue
    cols = ("row_seq bigint, property_category string, project_name_en string, floor_no string, "
            "carpet_area_sqmt double, buildup_area_sqmt double, saleable_area_sqmt double, other_area_sqmt double, "
            "terrace_area_sqmt double, balcony_area_sqmt double, city string")
    rows = [
        (1, "Sale", "Sunrise Heights", "3rd", 50.0, None, None, None, None, None, "Mumbai"),
        (2, "Sale", "   ", "3rd", 50.0, None, None, None, None, None, "Mumbai"),
        (3, "Sale", None, None, None, None, None, None, None, None, "Mumbai"),
        (4, "Sale", "A", "1st", 5.0, None, None, None, None, None, "Mumbai"),
        (5, "Sale", "A", "1st", 4.99, None, None, None, None, None, "Mumbai"),
        (6, "Sale", "A", "1st", 3000.0, None, None, None, None, None, "Mumbai"),
        (7, "Sale", "A", "", None, 3601.2, None, None, None, None, "Mumbai"),
        (8, "Lease", None, None, None, None, None, None, None, None, "Mumbai"),
        (9, "Sale", None, "2nd", 40.0, None, None, None, None, None, "Mumbai"),
        (9, "Sale", None, "2nd", 40.0, None, None, None, None, None, "Mumbai"),
        (10, "Sale", None, "2nd", 40.0, None, None, None, None, None, "Mumbai"),
    ]
    extracted = spark.createDataFrame(rows, cols)
    corrections = spark.createDataFrame([(10, "x"), (10, "y"), (99, "z")], "row_seq bigint, project_name string")

    def plain(r):
        area = r[4] if r[4] is not None else (round(r[5] / 1.2, 2) if r[5] is not None else None)
        out = []
        if r[2] is None or not r[2].strip():
            out.append("no project name")
        if area is None:
            out.append("no area")
        elif area < 5:
            out.append("area under 5 sqm")
        elif area > 3000:
            out.append("area over 3000 sqm")
        if r[3] is None or not r[3].strip():
            out.append("no floor")
        return out

    want = sorted((r[0], plain(r)) for r in rows if r[1] == "Sale" and r[0] != 10 and plain(r))
    got = sorted((r.row_seq, r.reasons) for r in review_queue(extracted, corrections).collect())
    assert got == want
    assert all(r.reason_count == len(r.reasons) for r in review_queue(extracted, corrections).collect())


def test_project_rate_bands_match_plain_aggregates(spark, odd):
    run = DeedRun(spark, odd)
    sales = derive_period(run.with_bedrooms(run.linked))
    sales = sales.where(F.col("index").isNotNull() & F.col("quarter").isNotNull())
    groups = ["index", "quarter", "bhk_br"]
    got = jobs.project_rate_by_quarter_bands(spark, odd)
    assert got.columns == [*groups, "sales", "rated", "median_rate"]
    assert _as_dict(got, groups) == _as_dict(_brute_rates(sales, groups), groups)
    total = {k: v[0] for k, v in _as_dict(jobs.project_rate_by_quarter(spark, odd), ["index", "quarter"]).items()}
    summed = {}
    for (i, q, _), v in _as_dict(got, groups).items():
        summed[(i, q)] = summed.get((i, q), 0) + v[0]
    assert summed == total


def test_rate_summary_runs_its_input_once(spark):
    runs = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def area(n):
        runs.add(1)
        return float(n)

    sales = spark.range(1, 5, numPartitions=1).select(F.lit("a").alias("village"), F.lit(12).alias("consideration_amt"), area("id").alias("net_carpet_area_sqmt"))
    assert [tuple(r) for r in rate_summary(sales, ["village"]).collect()] == [("a", 4, 4, 5.0)]
    assert runs.value == 4
