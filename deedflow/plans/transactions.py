"""Stage three: reviewed deeds to the published transaction table.

:class:`DeedRun` holds the input tables of one run and builds each intermediate frame once,
lazily, so jobs that need only an early step (for example the sales after dedupe) plan only
that part.  Frames are plain lazy plans; Catalyst prunes columns and pushes filters through
them into the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.areas import AREA_COLUMNS
from deedflow.functions.text import first_integer, normalise_key
from deedflow.operators import geocode as geo
from deedflow.operators.assemble import add_buyer_location, derive_period, publish, transaction_order, union_categories
from deedflow.operators.bedrooms import assign_bedroom_class
from deedflow.operators.description import unit_label
from deedflow.operators.deeds import add_village_coordinates, dedupe_deeds, map_office_code, translate_deed_type
from deedflow.operators.keyed import row_digest, store_digests
from deedflow.operators.registry import link_projects
from deedflow.operators.sales import (
    REVIEW_FIELDS, bucket_property_type, check_cities, dedupe_sales, infer_floor, map_floor_words, net_carpet_area, sale_defaults,
)
from deedflow.plans.extract import extract_attributes, read_replies
from deedflow.plans.prepare import prepare_rows
from deedflow.schemas import DEED_IDENTITY, DEEDS, SALE_IDENTITY, TABLES
from deedflow.session import work_path
from deedflow.sources.tables import read_table, require_columns


# What later stages read from a stored stage table, besides what only stage three needs.
STAGE_COLUMNS = [*DEEDS.fieldNames(), "property_category", "igr_village", "floor_no", "unit_no", "unit_number", "property_type"]
REVIEW_SHEET_COLUMNS = ["project_name_en", *[f"{c}_sqmt" for c in AREA_COLUMNS], "llm_processed", *[f"review_{f}" for f in REVIEW_FIELDS], "manual_processed"]


def reviews_per_deed(corrections: DataFrame, prefix: str = "review_") -> DataFrame:
    """Latest non-null value of each reviewed field per deed, plus a reviewed flag."""
    when_set = {f: F.when(F.col(f).isNotNull(), F.struct("reviewed_at", "correction_id")) for f in REVIEW_FIELDS}
    return corrections.groupBy("row_seq").agg(
        *[F.max_by(F.col(f), when_set[f]).alias(prefix + f) for f in REVIEW_FIELDS],
        F.lit(True).alias(prefix + "any"))


def reviewed_deeds(extracted: DataFrame, corrections: DataFrame) -> DataFrame:
    """Extracted deeds with the reviewers' values in ``review_`` columns and ``manual_processed``."""
    d = extracted.join(reviews_per_deed(corrections), "row_seq", "left")
    return d.withColumn("manual_processed", F.when(F.col("review_any"), F.lit("Yes")).otherwise(F.lit("No"))).drop("review_any")


def review_sheet(sales: DataFrame) -> DataFrame:
    """Extracted sales with empty columns for the values that reviewers may set; stage three starts from a filled-in copy."""
    return sales.select("*", *[F.lit(None).cast("string").alias(f"review_{f}") for f in REVIEW_FIELDS], F.lit("No").alias("manual_processed"))


class DeedRun:
    """The input tables of one run and the frames derived from them.

    ``stages`` starts the run from stored stage tables instead of raw deeds: ``prepared`` holds
    what stage one stored, and ``reviewed`` a :func:`review_sheet`.  Steps before them aren't run,
    and their inputs aren't read.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *, registration_mdy: bool = True,
                 execution_mdy: bool = True, max_diff: float = 5.0, tables: dict[str, str] | None = None,
                 stage_tables: bool = True, stages: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.stage_tables = stage_tables
        self.tables = dict(tables or {})
        self.data_dir = data_dir
        self.registration_mdy = registration_mdy
        self.execution_mdy = execution_mdy
        self.max_diff = max_diff
        self.stages = dict(stages or {})

    def table(self, name: str) -> DataFrame:
        """An input table; ``tables`` may point a name at a stored copy (e.g. a growing cache)."""
        if name in self.tables:
            return self.spark.read.parquet(self.tables[name]).select(*TABLES[name].fieldNames())
        return read_table(self.spark, self.data_dir, name)

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Write a narrow table that several branches read under the shared work folder, and read it back.

        Deeds themselves aren't stored: their texts are most of a table, and each text rule feeds
        only one branch of a job, so the rules that a job needs run once as part of its plan.
        """
        if not self.stage_tables:
            return df
        path = work_path(self.spark, "stages", name, unique=True)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # -- stage one and two ---------------------------------------------------------------
    def _given(self, name: str) -> DataFrame:
        """A stage table that the run starts from; fails naming the columns it lacks."""
        require_columns(self.stages[name], STAGE_COLUMNS + (REVIEW_SHEET_COLUMNS if name == "reviewed" else []), f"stage table {name}")
        return self.stages[name]

    @cached_property
    def rows(self) -> DataFrame:
        """Prepared deeds with their repeats."""
        return prepare_rows(self.table("deeds"), self.table("deed_types"), self.table("village_directory"),
                            self.registration_mdy, self.execution_mdy)

    @cached_property
    def identities(self) -> DataFrame:
        """Stored digests of what identifies each deed and, if it's a sale, its transaction.

        Both hold the description, which is most of a deed, so one pass over the texts gives both.
        """
        d = translate_deed_type(self.rows, self.table("deed_types")).withColumn("propertydescription", F.sha2("propertydescription", 256))
        return store_digests(d, "row_seq", deed=row_digest(DEED_IDENTITY),
                             sale=F.when(F.col("property_category") == "Sale", row_digest(SALE_IDENTITY)))

    @cached_property
    def prepared(self) -> DataFrame:
        if "prepared" in self.stages:
            return self._given("prepared")
        return dedupe_deeds(self.rows, digests=self.identities.select("row_seq", F.col("deed").alias("digest")))

    @cached_property
    def extracted(self) -> DataFrame:
        return extract_attributes(self.prepared, self.stored("replies", read_replies(self.table("model_replies"))))

    @cached_property
    def reviewed(self) -> DataFrame:
        if "reviewed" in self.stages:
            return self._given("reviewed")
        return reviewed_deeds(self.extracted, self.table("corrections"))

    # -- stage three: reshape all categories -----------------------------------------------
    @cached_property
    def translated(self) -> DataFrame:
        """The deeds that stage three starts from, with what identifies a sale but without replies and reviews."""
        given = self._given("reviewed") if "reviewed" in self.stages else self.prepared
        check_cities(given)
        return translate_deed_type(given, self.table("deed_types"))

    @cached_property
    def reshaped(self) -> DataFrame:
        """Extracted deeds with translation, reviews, net area and floor, for every category."""
        d = translate_deed_type(self.reviewed, self.table("deed_types"))
        d = d.withColumns({
            "project_name": F.coalesce(F.col("review_project_name"), F.col("project_name_en")),
            "floor_label": F.coalesce(F.col("review_floor_no"), F.col("floor_no")),
            "unit_number": F.when(F.col("review_unit_no").isNotNull(), first_integer(F.col("review_unit_no"))).otherwise(F.col("unit_number")),
            "property_type_raw": F.coalesce(F.col("review_property_type_raw"), F.col("property_type")),
        }).withColumn("unit_no", unit_label(F.col("property_type_raw"), F.col("unit_number")))
        d = net_carpet_area(d, review_col="review_net_carpet_area_sqmt")
        d = map_floor_words(d, self.table("floor_words"), label_col="floor_label", out_col="floor_mapped")
        # A reviewed floor that the word table doesn't list is published as written, never inferred over.
        d = d.withColumn("floor_mapped", F.coalesce("floor_mapped", "review_floor_no"))
        return d

    @cached_property
    def sales_deduped(self) -> DataFrame:
        sale = F.col("property_category") == "Sale"
        if self.stages:
            return dedupe_sales(self.reshaped.where(sale), source=self.translated.where(sale))
        check_cities(self.prepared)
        # Repeated deeds are repeated sales too, as village and transaction type follow from what identifies a deed.
        # So the first sale of a group is never a repeated deed, and the digests may cover these.
        digests = self.identities.where("sale is not null").select("row_seq", F.col("sale").alias("digest"))
        return dedupe_sales(self.reshaped.where(sale), digests=digests)

    @cached_property
    def sales(self) -> DataFrame:
        """Cleaned sales: inferred floor, bucket, location, default type and city."""
        s = self.sales_deduped.withColumns({
            "floor_no": infer_floor(F.col("floor_mapped"), F.col("unit_number")),
            "property_type": bucket_property_type(F.col("property_type_raw")),
            "deed_city": F.col("city"),
        })
        return sale_defaults(s, review_location="review_location")

    @cached_property
    def linked(self) -> DataFrame:
        """Sales with project id (text), registry coordinates and the link step."""
        return link_projects(self.sales, self.table("projects"), name_col="project_name",
                             village_col="igr_village", city_col="city")

    @cached_property
    def addressed(self) -> DataFrame:
        """Linked sales with normalised name and village and their geocoding address."""
        d = self.linked.withColumns({
            "project_name": normalise_key("project_name"),
            "igr_village": normalise_key("igr_village"),
            "location": normalise_key("location"),
        })
        return d.withColumn("address", geo.address_key(F.col("project_name"), F.col("igr_village"), F.col("city")))

    @cached_property
    def cached_coordinates(self) -> DataFrame:
        return geo.fill_from_cache(self.addressed, self.table("geocode_cache"))

    def geocoded(self, answers: DataFrame | None) -> DataFrame:
        """Coordinates after the cache and, when given, the stored service answers."""
        d = self.cached_coordinates
        return d if answers is None else geo.apply_answers(d, answers)

    def with_bedrooms(self, sales: DataFrame) -> DataFrame:
        return assign_bedroom_class(sales, self.table("projects"), self.table("bhk_keywords"),
                                    max_diff=self.max_diff)

    def enriched_sales(self, answers: DataFrame | None) -> DataFrame:
        s = self.with_bedrooms(self.geocoded(answers))
        return add_buyer_location(s, self.table("postal_directory"))

    def order_keys(self) -> DataFrame:
        """Every row of the published table by the columns that decide its place."""
        keys = ["row_seq", "property_category"]
        return union_categories(self.linked.select(*keys, "index"), self.reshaped.where(F.col("property_category") != "Sale").select(*keys))

    def transactions(self, answers: DataFrame | None = None) -> DataFrame:
        """The 49-column published table, in published order."""
        others = (self.reshaped.where(F.col("property_category") != "Sale")
                  .withColumns({"floor_no": F.col("floor_mapped"), "deed_city": F.col("city"),
                                "city": F.lit(None).cast("string"), "property_type": F.lit(None).cast("string")}))
        allrows = union_categories(self.enriched_sales(answers), others)
        allrows = map_office_code(allrows, self.table("sro_offices"), city_col="deed_city")
        allrows = add_village_coordinates(allrows, self.table("village_directory"))
        allrows = derive_period(allrows)
        allrows = allrows.withColumnsRenamed({
            "areaname": "village_mr", "sroname": "sro_name", "docno": "document_no",
            "consideration_amt": "agreement_price", "marketvalue": "market_value",
            "propertydescription": "property_description", "sellerparty": "seller_name",
            "purchaserparty": "purchaser_name"})
        return publish_with_seq(allrows).orderBy(*transaction_order())


def publish_with_seq(df: DataFrame) -> DataFrame:
    """``row_seq`` followed by the 49 published columns in order and type."""
    fields = publish(df).schema.fields
    present = set(df.columns)
    return df.select("row_seq", *[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                                  for f in fields])


GeocoderFactory = Callable[[], object]


def geocode_and_store(run: DeedRun, client_factory: GeocoderFactory, answers_path: str, cache_path: str,
                      partitions: int = 8) -> DataFrame:
    """Ask the service for pending addresses, store the statuses and append hits to the cache.

    The statuses are written before anything joins them, so the service is asked once per
    address even if a later stage is recomputed.  They are stored round by round: after a stop,
    another run with the same ``answers_path`` goes on from there.  Returns the stored statuses.
    """
    path = work_path(run.spark, "pending_addresses", unique=True)
    geo.pending_addresses(run.cached_coordinates).write.parquet(path)
    stored = geo.geocode_in_rounds(run.spark.read.parquet(path), client_factory, answers_path, partitions)
    cache = run.spark.read.parquet(cache_path)
    geo.new_cache_rows(cache, stored).write.mode("append").parquet(cache_path)
    return stored
