"""Deed-level cleaning and dimension lookups (stage one and the shared lookups of stage three)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.dates import render_date_cell
from deedflow.functions.text import per_text
from deedflow.operators.keyed import drop_repeats, first_per_key, lookup
from deedflow.schemas import DEED_IDENTITY

CATEGORIES = ("Sale", "Lease", "Other")


def title_case_description(deeds: DataFrame, column: str = "propertydescription") -> DataFrame:
    """Title-case the description the way the exports were cleaned before any extraction."""
    return deeds.withColumn(column, per_text(str.title)(column))


def format_date_cells(deeds: DataFrame, registration_mdy: bool = True, execution_mdy: bool = True) -> DataFrame:
    """Render spreadsheet date cells (ISO text) of both deed dates; typed text stays as it is."""
    return deeds.withColumns({
        "registrationdate": render_date_cell("registrationdate", registration_mdy),
        "dateofexecution": render_date_cell("dateofexecution", execution_mdy),
    })


def dedupe_deeds(deeds: DataFrame, keys: list[str] | None = None, digests: DataFrame | None = None) -> DataFrame:
    """Keep the first row (lowest ``row_seq``) of each group of identical deeds, nulls equal.

    ``digests`` may hold the stored digests of ``keys``, see :func:`drop_repeats`.
    """
    return drop_repeats(deeds, keys or DEED_IDENTITY, "row_seq", digests=digests)


def duplicate_deed_report(deeds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per group of repeated deeds: kept row, number of copies, files, and seller drift."""
    keys = list(keys or DEED_IDENTITY)
    seller = F.coalesce(F.col("sellerparty"), F.lit("\u0000null"))
    return (deeds.groupBy(*keys)
            .agg(F.min("row_seq").alias("kept_row_seq"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("source_file").alias("files"),
                 (F.min(seller) != F.max(seller)).alias("sellers_differ"))
            .where(F.col("rows") > 1)
            .select("kept_row_seq", (F.col("rows") - 1).alias("copies"), "files", "sellers_differ"))


def categorise_deeds(deeds: DataFrame, deed_types: DataFrame) -> DataFrame:
    """``property_category`` Sale or Lease by exact deed-type name; everything else is Other."""
    dim = deed_types.where(F.col("property_category").isin("Sale", "Lease")).select(
        F.col("docname").alias("_docname"), F.col("property_category").alias("_category"))
    out = lookup(deeds, first_per_key(dim, ["_docname"], "_category"), [("docname", "_docname")])
    return (out.withColumn("property_category", F.coalesce(F.col("_category"), F.lit("Other")))
            .drop("_category"))


def translate_deed_type(deeds: DataFrame, deed_types: DataFrame) -> DataFrame:
    """English ``transaction_type`` by exact deed-type name; a miss stays null."""
    dim = deed_types.select(F.col("docname").alias("_docname"), F.col("transaction_type").alias("_tt"))
    return lookup(deeds, first_per_key(dim, ["_docname"], "_tt"), [("docname", "_docname")]).withColumnRenamed("_tt", "transaction_type")


def current_village_directory(villages: DataFrame) -> DataFrame:
    """One row per village name: the latest listing (highest ``row_seq``); null names are left out."""
    named = villages.where(F.col("village").isNotNull())
    return first_per_key(named, ["village"], "row_seq", last=True,
                         keep=["row_seq", "village_name_eng", "present", "project_location_lat",
                               "project_location_lng"])


def map_villages(deeds: DataFrame, villages: DataFrame) -> DataFrame:
    """``igr_village``: the current listing's present name, else its English name (exact match)."""
    cur = current_village_directory(villages).select(
        F.col("village").alias("_village"),
        F.coalesce("present", "village_name_eng").alias("igr_village"))
    return lookup(deeds, cur, [("areaname", "_village")])


def add_village_coordinates(deeds: DataFrame, villages: DataFrame) -> DataFrame:
    """``location_lat`` / ``location_lng`` of the deed's Marathi village (exact match)."""
    cur = current_village_directory(villages).select(
        F.col("village").alias("_village"),
        F.col("project_location_lat").alias("location_lat"),
        F.col("project_location_lng").alias("location_lng"))
    return lookup(deeds, cur, [("areaname", "_village")])


def map_office_code(deeds: DataFrame, offices: DataFrame, city_col: str = "city",
                    name_col: str = "sroname") -> DataFrame:
    """Replace ``sro_code`` by the code listed for the deed's city and exact office name."""
    dim = offices.select(F.col("city").alias("_city"), F.col("sro_name").alias("_name"),
                         F.col("sro_code").alias("_code"))
    dim = first_per_key(dim, ["_city", "_name"], "_code")
    out = lookup(deeds, dim, [(city_col, "_city"), (name_col, "_name")])
    return out.withColumn("sro_code", F.col("_code")).drop("_code")
