"""Runs that start from stored stage tables, and their CSV form."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.operators.description import add_floor_unit_type
from deedflow.operators.keyed import drop_repeats
from deedflow.operators.sales import check_cities, dedupe_sales, map_floor_words
from deedflow.plans.transactions import DeedRun
from deedflow.session import work_path
from deedflow.sources.tables import MissingColumnsError


def test_missing_columns_are_named(spark, odd):
    few = spark.createDataFrame([(1, "Sale")], "row_seq bigint, property_category string")
    with pytest.raises(MissingColumnsError, match="propertydescription.*unit_number"):
        DeedRun(spark, odd, stages={"prepared": few}).prepared
    with pytest.raises(MissingColumnsError, match="review_location"):
        DeedRun(spark, odd, stages={"reviewed": few}).reviewed


def test_repeats_are_found_without_sorting_texts(spark):
    rows = [(3, "a", None), (1, "a", None), (2, None, "a"), (4, "a", ""), (5, None, "a"), (6, None, None), (7, None, None)]
    df = spark.createDataFrame(rows, "row_seq bigint, text string, other string")
    kept = drop_repeats(df, ["text", "other"], "row_seq")
    assert sorted(r["row_seq"] for r in kept.collect()) == [1, 2, 4, 6]
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "Sort" not in plan and "Aggregate" not in plan
    assert drop_repeats(df.where("false"), ["text"], "row_seq").collect() == []


def test_repeats_are_found_in_a_source_with_fewer_steps(spark):
    source = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None)], "row_seq long, text string")
    kept = drop_repeats(source.select("row_seq"), ["text"], "row_seq", source)
    assert kept.columns == ["row_seq"] and {r[0] for r in kept.collect()} == {1, 3}


def test_no_text_rule_runs_for_a_floor_that_nobody_reads(spark):
    deeds = spark.range(1).select("id", F.col("id").cast("string").alias("propertydescription"))
    words = spark.createDataFrame([("Ground", "0"), ("Ground", "0")], "label string, floor_no string")
    mapped = map_floor_words(add_floor_unit_type(deeds), words)
    plan = mapped.select("id")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "ArrowEvalPython" not in plan
    assert mapped.count() == 1


def test_unknown_city_stops_a_run_whatever_it_returns(spark):
    check_cities(spark.createDataFrame([(" Mumbai ",), ("pune",)], "city string"))
    with pytest.raises(Exception, match="no saleable factor for city Nagpur"):
        check_cities(spark.createDataFrame([("thane",), ("Nagpur",)], "city string"))


def test_a_run_stores_no_deed_texts(spark, odd):
    DeedRun(spark, odd).linked
    stored = Path(work_path(spark, "stages").removeprefix("file:"))
    tables = [spark.read.parquet(str(table)) for stage in stored.iterdir() for table in stage.iterdir()]
    assert tables and not any({"propertydescription", "sellerparty", "purchaserparty"} & set(t.columns) for t in tables)


def test_deeds_and_sales_are_told_apart_in_one_pass_over_the_texts(spark, odd):
    folder = Path(work_path(spark, "digests").removeprefix("file:"))
    before = set(folder.glob("*"))
    run = DeedRun(spark, odd)
    got = run.sales_deduped.select("row_seq")
    assert len(set(folder.glob("*")) - before) == 1
    want = dedupe_sales(run.reshaped.where("property_category = 'Sale'")).select("row_seq")
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
