"""Stage one: raw deed exports to prepared deeds, written per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators.deeds import (
    CATEGORIES, categorise_deeds, dedupe_deeds, format_date_cells, map_villages, title_case_description,
)
from deedflow.operators.description import add_floor_unit_type
from deedflow.sources.tables import load_raw_deeds


def prepare_rows(deeds: DataFrame, deed_types: DataFrame, villages: DataFrame,
                 registration_mdy: bool = True, execution_mdy: bool = True) -> DataFrame:
    """Validate, title-case, render date cells, categorise, add village, floor, unit and type; repeats stay.

    All of this runs in one pass over the deeds: the lookups are small, and the extraction steps are
    projections.
    """
    d = title_case_description(load_raw_deeds(deeds))
    d = format_date_cells(d, registration_mdy, execution_mdy)
    return add_floor_unit_type(map_villages(categorise_deeds(d, deed_types), villages))


def prepare_deeds(deeds: DataFrame, deed_types: DataFrame, villages: DataFrame,
                  registration_mdy: bool = True, execution_mdy: bool = True) -> DataFrame:
    """:func:`prepare_rows` without repeated deeds."""
    return dedupe_deeds(prepare_rows(deeds, deed_types, villages, registration_mdy, execution_mdy))


def prepare_report(raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """Rows before and after dedupe, and rows per category, as (metric, value) rows."""
    loaded = load_raw_deeds(raw).agg(F.count(F.lit(1)).alias("v")).select(F.lit("rows_before_dedupe").alias("metric"), "v")
    counts = prepared.groupBy("property_category").agg(F.count(F.lit(1)).alias("v"))
    after = counts.agg(F.sum("v").alias("v")).select(F.lit("rows_after_dedupe").alias("metric"), "v")
    per = counts.select(F.concat(F.lit("rows_"), F.lower("property_category")).alias("metric"), "v")
    return loaded.unionByName(after).unionByName(per).withColumnRenamed("v", "value")


def category_counts(prepared: DataFrame) -> DataFrame:
    """Deeds per category, most frequent first (ties by category)."""
    return (prepared.groupBy("property_category").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("property_category")))


def write_by_category(prepared: DataFrame, path: str) -> None:
    """Write one output per category (Sale, Lease, Other) under ``path``, replacing earlier output."""
    (prepared.where(F.col("property_category").isin(*CATEGORIES))
     .write.mode("overwrite").partitionBy("property_category").parquet(path))


def read_category(spark: SparkSession, path: str, category: str | None = None) -> DataFrame:
    """Read written prepared deeds back; a category reads only its own output folder."""
    df = spark.read.parquet(path)
    return df.where(F.col("property_category") == category) if category else df
