"""One entry point per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Each job reads them, runs its step
of the pipeline over the whole tables and returns the step's result with its published
columns.  Jobs that store results (category outputs, reply and geocode stores) write under the
session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.areas import AREA_COLUMNS, first_number, land_area_to_sqm
from deedflow.functions.text import normalise_key
from deedflow.operators import bedrooms as bhk
from deedflow.operators import deeds as dd
from deedflow.operators import description as desc
from deedflow.operators import geocode as geo
from deedflow.operators import registry as reg
from deedflow.operators import replies as rep
from deedflow.operators.assemble import add_buyer_location as buyer_location
from deedflow.operators.assemble import derive_period as period
from deedflow.operators.assemble import order_positions
from deedflow.operators.quantiles import exact_percentile
from deedflow.operators.sales import (
    audit_area_range as area_audit, bucket_property_type as bucket, infer_floor, map_floor_words,
    merge_reviews as reviews, net_carpet_area as net_area, review_queue, reviewer_workload, sale_defaults,
)
from deedflow.operators.valuation import comparable_sales, resale_history
from deedflow.plans import reports as rp
from deedflow.plans.extract import write_review_table
from deedflow.plans.prepare import category_counts as counts_by_category
from deedflow.plans.prepare import prepare_report, write_by_category
from deedflow.plans.transactions import DeedRun
from deedflow.session import work_path
from deedflow.sources.tables import header_mapping, load_raw_deeds, read_deeds, read_table

DEFAULT_MODEL = "extraction-model"

PREPARED_COLUMNS = ["row_seq", "docno", "docname", "registrationdate", "dateofexecution", "sroname",
                    "propertydescription", "areaname", "consideration_amt", "marketvalue", "property_category",
                    "igr_village", "floor_no", "unit_no", "property_type"]


def _deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deeds(spark, data_dir)


def _titled(spark: SparkSession, data_dir: str) -> DataFrame:
    return dd.title_case_description(_deeds(spark, data_dir))


# ---- stage one ------------------------------------------------------------------------------

def load_raw_deeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated raw deeds: unusable rows dropped, everything else unchanged."""
    return load_raw_deeds(_deeds(spark, data_dir))


def load_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from deedflow.sources.tables import load_report
    return load_report(_deeds(spark, data_dir))


def prepare_deeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one end to end; the prepared deeds are written per category and read back."""
    prepared = DeedRun(spark, data_dir).prepared
    path = work_path(spark, "prepared", unique=True)
    write_by_category(prepared.select(*PREPARED_COLUMNS), path)
    return spark.read.parquet(path).select(*PREPARED_COLUMNS)


def prepare_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = DeedRun(spark, data_dir)
    return prepare_report(run.table("deeds"), run.prepared)


def write_deeds_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write prepared deeds per category (overwriting) and return the written rows' keys."""
    path = work_path(spark, "by_category", unique=True)
    write_by_category(DeedRun(spark, data_dir).prepared.select(*PREPARED_COLUMNS), path)
    return spark.read.parquet(path).select("row_seq", "property_category")


def title_case_description_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _titled(spark, data_dir).select("row_seq", F.col("propertydescription").alias("description"))


def format_date_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dd.format_date_cells(_deeds(spark, data_dir)).select("row_seq", "registrationdate", "dateofexecution")


def dedupe_deeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dd.format_date_cells(dd.title_case_description(load_raw_deeds(_deeds(spark, data_dir))))
    return dd.dedupe_deeds(d).select("row_seq", "docno", "docname", "registrationdate", "sroname",
                                     "propertydescription", "areaname", "consideration_amt", "marketvalue",
                                     "sellerparty")


def duplicate_deed_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dd.format_date_cells(dd.title_case_description(load_raw_deeds(_deeds(spark, data_dir))))
    return dd.duplicate_deed_report(d)


def categorise_deeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dd.categorise_deeds(_deeds(spark, data_dir), read_table(spark, data_dir, "deed_types"))
    return d.select("row_seq", "property_category")


def category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts_by_category(DeedRun(spark, data_dir).prepared)


def map_villages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dd.map_villages(_deeds(spark, data_dir), read_table(spark, data_dir, "village_directory"))
    return d.select("row_seq", "igr_village")


def current_village_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dd.current_village_directory(read_table(spark, data_dir, "village_directory"))


def extract_floor_phrase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _titled(spark, data_dir).select("row_seq", desc.floor_phrase(F.col("propertydescription")).alias("floor_phrase"))


def clean_floor_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    phrase = desc.floor_phrase(F.col("propertydescription"))
    return _titled(spark, data_dir).select("row_seq", desc.floor_label(phrase).alias("floor_no"))


def extract_unit_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _titled(spark, data_dir).withColumn("unit_phrase", desc.unit_phrase(F.col("propertydescription")))
    return d.select("row_seq", "unit_phrase", desc.unit_number(F.col("unit_phrase")).alias("unit_number"))


def classify_description_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return desc.add_floor_unit_type(_titled(spark, data_dir)).select("row_seq", "property_type")


def format_unit_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return desc.add_floor_unit_type(_titled(spark, data_dir)).select("row_seq", "unit_no")


def extract_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return desc.add_area_texts(_titled(spark, data_dir)).select("row_seq", *AREA_COLUMNS)


def area_to_sqm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return desc.add_area_texts(_titled(spark, data_dir)).select("row_seq", *[f"{c}_sqmt" for c in AREA_COLUMNS])


def extract_block_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return desc.add_block(_titled(spark, data_dir)).select("row_seq", "block_no")


def pincode_from_purchaser_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deeds(spark, data_dir).select("row_seq", desc.pincode(F.col("purchaserparty")).alias("buyer_pincode"))


def translate_deed_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dd.translate_deed_type(_deeds(spark, data_dir), read_table(spark, data_dir, "deed_types"))
    return d.select("row_seq", "transaction_type")


def map_floor_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = desc.add_floor_unit_type(_titled(spark, data_dir))
    return map_floor_words(d, read_table(spark, data_dir, "floor_words")).select("row_seq", "floor")


def map_office_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dd.map_office_code(_deeds(spark, data_dir), read_table(spark, data_dir, "sro_offices")).select(
        "row_seq", "sro_code")


def add_village_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dd.add_village_coordinates(_deeds(spark, data_dir), read_table(spark, data_dir, "village_directory"))
    return d.select("row_seq", "location_lat", "location_lng")


def derive_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return period(dd.format_date_cells(_deeds(spark, data_dir))).select("row_seq", "transaction_date", "year", "quarter")


def normalise_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_mapping(spark, _deeds(spark, data_dir))


# ---- stage two ------------------------------------------------------------------------------

def extract_deed_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two end to end; the review table is written and read back."""
    run = DeedRun(spark, data_dir)
    path = work_path(spark, "review", unique=True)
    write_review_table(run.extracted, path)
    from deedflow.plans.extract import REVIEW_COLUMNS
    return spark.read.parquet(path).select(*REVIEW_COLUMNS)


def _sale_requests(run: DeedRun, model: str = DEFAULT_MODEL) -> DataFrame:
    sales = run.prepared.where((F.col("property_category") == "Sale") & F.col("propertydescription").isNotNull())
    return rep.add_model_requests(desc.add_block(sales), model)


def build_model_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sale_requests(DeedRun(spark, data_dir)).select("row_seq", "request_key")


def latest_model_replies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.latest_model_replies(read_table(spark, data_dir, "model_replies"))


def parse_model_replies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.parse_model_replies(rep.latest_model_replies(read_table(spark, data_dir, "model_replies")))


def resume_model_extraction_job(spark: SparkSession, data_dir: str, restart: bool = False) -> DataFrame:
    run = DeedRun(spark, data_dir)
    requests = _sale_requests(run).select("row_seq")
    return rep.pending_requests(requests, run.table("model_replies"), restart=restart).select(
        "row_seq", "stored_attempts")


# ---- stage three: sales ---------------------------------------------------------------------

def merge_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews(_deeds(spark, data_dir), read_table(spark, data_dir, "corrections"))


def land_area_to_sqm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "corrections")
    return c.select("correction_id", land_area_to_sqm(F.col("net_carpet_area_sqmt")).alias("area_sqm"))


def net_carpet_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = desc.add_area_texts(_titled(spark, data_dir))
    rv = reviews(d, read_table(spark, data_dir, "corrections")).select(
        "row_seq", F.col("net_carpet_area_sqmt").alias("_review_area"))
    d = net_area(d.join(rv, "row_seq", "left"), review_col="_review_area")
    return d.select("row_seq", "net_carpet_area_sqmt", "terrace_sqmt", "balcony_sqmt")


def dedupe_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DeedRun(spark, data_dir).sales_deduped.select("row_seq")


def rebuild_reviewed_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit label and floor of each distinct sale, with reviewers' corrections applied."""
    return DeedRun(spark, data_dir).sales.select("row_seq", "unit_no", "floor_no")


def dedupe_sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = DeedRun(spark, data_dir)
    before = run.reshaped.where(F.col("property_category") == "Sale").agg(F.count(F.lit(1)).alias("before"))
    after = run.sales_deduped.agg(F.count(F.lit(1)).alias("after"))
    return before.crossJoin(after)


def infer_floor_from_unit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor of each deduplicated sale: its mapped floor label, else inferred from the unit number."""
    return _with_described_floor(DeedRun(spark, data_dir)).select("row_seq", "floor_no")


def audit_area_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_audit(DeedRun(spark, data_dir).sales)


def review_queue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreviewed sale deeds of stage two whose project name, area or floor needs a reviewer."""
    run = DeedRun(spark, data_dir)
    return review_queue(run.extracted, run.table("corrections"))


def apply_sale_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DeedRun(spark, data_dir).sales.select("row_seq", "location", "transaction_type", "city")


def bucket_property_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DeedRun(spark, data_dir).sales.select("row_seq", "property_type")


def property_bucket_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per property bucket, most frequent first."""
    return (DeedRun(spark, data_dir).sales.groupBy("property_type").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "property_type"))


def reviewer_workload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections, deeds and fields that each reviewer worked on."""
    return reviewer_workload(read_table(spark, data_dir, "corrections"), read_table(spark, data_dir, "correction_reviewers"))


def coerce_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    linked = DeedRun(spark, data_dir).linked
    return linked.select("row_seq", reg.index_text(F.col("index")).alias("index"),
                         first_number(F.col("review_net_carpet_area_sqmt")).alias("net_carpet_area_sqmt"))


# ---- registry linking -----------------------------------------------------------------------

def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "projects")


def filter_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.filter_registry(_registry(spark, data_dir)).select("index", "modified_project_name")


def normalise_link_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.normalise_link_keys(reg.filter_registry(_registry(spark, data_dir))).select(
        "index", "name_key", "location_key", "aliases_text")


def _deduped_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.dedupe_registry(reg.normalise_link_keys(reg.filter_registry(_registry(spark, data_dir))))


def dedupe_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deduped_registry(spark, data_dir)


def link_registry_alias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_aliases(_deduped_registry(spark, data_dir)).select(
        "name_key", "alias", "index", "project_lat", "project_lng")


def link_registry_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = DeedRun(spark, data_dir)
    keyed = run.sales.withColumns({"name_key": normalise_key("project_name"), "village_key": normalise_key("igr_village")})
    out = reg.link_exact(keyed, _deduped_registry(spark, data_dir))
    return out.select("row_seq", F.col("_index").alias("index"), F.col("_lat").alias("project_lat"),
                      F.col("_lng").alias("project_lng"))


def unregistered_projects(run: DeedRun) -> DataFrame:
    """Reviewed projects that the registry doesn't list, with their numbered ids and first deeds."""
    keyed = run.sales.withColumns({"name_key": normalise_key("project_name"), "village_key": normalise_key("igr_village")})
    registry = _deduped_registry(run.spark, run.data_dir)
    linked = reg.link_alias(reg.link_exact(keyed, registry), reg.registry_aliases(registry))
    unlinked = linked.where(F.col("_index").isNull() & (F.col("manual_processed") == "Yes"))
    return reg.number_unregistered(unlinked).select(
        "city", F.col("name_key").alias("project_name"), F.col("village_key").alias("igr_village"), "index", "first_row_seq")


def number_unregistered_projects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unregistered_projects(DeedRun(spark, data_dir)).drop("first_row_seq")


def link_projects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DeedRun(spark, data_dir).linked.select("row_seq", "index", "project_lat", "project_lng")


def suggest_project_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each project name that the registry doesn't list in its village, the most similar one that it does."""
    run = DeedRun(spark, data_dir)
    unlinked = run.linked.where(F.coalesce("link_step", F.lit("unregistered")) == "unregistered").select("name_key", "village_key")
    return reg.suggest_links(run.stored("unlinked", unlinked), _deduped_registry(spark, data_dir)).select(
        F.col("name_key").alias("project_name"), F.col("village_key").alias("igr_village"), "sales", "index",
        F.col("suggested_name").alias("name_key"), "distance")


def link_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    linked = DeedRun(spark, data_dir).linked
    return linked.groupBy(F.coalesce("link_step", F.lit("unlinked")).alias("step")).agg(F.count(F.lit(1)).alias("deeds"))


# ---- geocoding (cache side; the service side takes a client) ----------------------------------

def build_address_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DeedRun(spark, data_dir).addressed.select("row_seq", "address")


def fill_cached_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.current_cache(read_table(spark, data_dir, "geocode_cache")).select(
        "api_call_input", "row_seq", "project_lat_x", "project_lng_x")


def geocode_cache_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached addresses that are corrected, found or missed, to pick those worth correcting by hand."""
    return geo.cache_health(read_table(spark, data_dir, "geocode_cache"))


def pending_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.pending_addresses(DeedRun(spark, data_dir).cached_coordinates)


# ---- bedrooms -------------------------------------------------------------------------------

def decode_registry_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested text of both registry cells as typed lists of units with their areas."""
    return _registry(spark, data_dir).select("index", bhk.listed_units(F.col("bhk_wise_ca")).alias("bhk_wise_ca"),
                                             bhk.listed_inventory(F.col("carpet_wise_total_sold_units")).alias("carpet_wise_total_sold_units"))


def flatten_unit_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bhk.flatten_unit_areas(_registry(spark, data_dir))


def canonical_bhk_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bhk.canonical_labels(bhk.flatten_unit_areas(_registry(spark, data_dir)),
                                read_table(spark, data_dir, "bhk_keywords"))


def _bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    run = DeedRun(spark, data_dir)
    return run.with_bedrooms(run.linked)


def attach_unit_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bedrooms(spark, data_dir).select("row_seq", F.col("bhk_target").alias("target"), "n_candidates")


def match_bhk_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bedrooms(spark, data_dir).where("bhk_target").select("row_seq", "bhk_exact")


def match_bhk_nearest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bedrooms(spark, data_dir).where("bhk_target").select("row_seq", "bhk_matched")


def assign_bhk_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _bedrooms(spark, data_dir)
    return b.where((F.col("property_type") == "Flat") & F.col("bhk_matched").isNull()).select("row_seq", "bhk_band")


def finalise_bhk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bedrooms(spark, data_dir).select("row_seq", "bhk_br")


def assign_bedroom_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bedrooms(spark, data_dir).select("row_seq", "bhk_br")


def bedroom_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _bedrooms(spark, data_dir)
    return b.agg(F.count_if("bhk_target").alias("targeted"), F.count_if(F.col("bhk_matched").isNotNull()).alias("matched"),
                 F.count_distinct(F.when(F.col("bhk_target"), F.col("index"))).alias("area_tables"))


def explode_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bhk.explode_inventory(_registry(spark, data_dir)).select("index", "phase", "label", "area")


def bhk_area_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bhk.bhk_area_percentiles(_registry(spark, data_dir), read_table(spark, data_dir, "bhk_keywords"))


def bhk_band_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bhk.bhk_band_edges(bhk_area_percentiles_job(spark, data_dir))


# ---- assembly -------------------------------------------------------------------------------

def add_buyer_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = buyer_location(DeedRun(spark, data_dir).sales, read_table(spark, data_dir, "postal_directory"))
    return s.select("row_seq", "buyer_pincode", "locality_of_buyer", "district", "statename")


def _transactions_without_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return DeedRun(spark, data_dir).transactions(None)


def union_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DeedRun(spark, data_dir).order_keys().select("row_seq", "property_category")


def order_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published row's place, from a narrow table of what decides it."""
    return order_positions(DeedRun(spark, data_dir).order_keys())


def build_transactions_cache_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three with coordinates from the registry and the cache only (no service calls)."""
    return _transactions_without_service(spark, data_dir)


def audit_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's row counts at each cleaning and matching step, one row per metric: part of :func:`step_report_job`."""
    names = {"deeds_before": "prepared_rows", "deeds_after": "deduped_rows", "sales_before": "sales_before_dedupe", "sales_after": "sales_after_dedupe",
             **{name: name for name in ("raw_rows", "registry_duplicates", "units_without_floor", "bhk_targets", "area_tables", "bhk_matched")}}
    counts = rp.union_reports(*_step_reports(DeedRun(spark, data_dir), rp.DEED_STEPS))
    return counts.where(F.col("metric").isin(*names)).replace(names, subset="metric")


# ---- reports over the whole run -------------------------------------------------------------

def sales_by_village_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sale with its English village, net carpet area and quarter.

    Raw dates are kept as text (no cell rendering) and parsed day-first for the quarter.
    """
    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    d = dd.dedupe_deeds(dd.title_case_description(load_raw_deeds(_deeds(spark, data_dir))))
    d = dd.categorise_deeds(d, t("deed_types")).where(F.col("property_category") == "Sale")
    d = dd.map_villages(d, t("village_directory"))
    d = net_area(desc.add_area_texts(d))
    return period(d).select("row_seq", "igr_village", "net_carpet_area_sqmt", "quarter")


def _rate():
    """Price per square metre, null unless price and area are both positive."""
    price, area = F.col("consideration_amt").cast("double"), F.col("net_carpet_area_sqmt")
    return F.when((price > 0) & (area > 0), price / area)


def comparable_sales_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each sale's price per square metre against the latest comparable sales before it."""
    return comparable_sales(period(DeedRun(spark, data_dir).sales).withColumn("rate", _rate()), n)


def resale_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's sales in order, with the change in price since the one before."""
    return resale_history(period(DeedRun(spark, data_dir).linked).where("name_key is not null"))


def rate_summary(sales: DataFrame, groups: list[str]) -> DataFrame:
    """Sales count, rated count and median price per square metre for each group.

    A sale is rated when its agreement price and net carpet area are both positive.  Counts
    are map-side combined aggregates; the median is an exact radix select
    (:func:`exact_percentile`), so a group holding a large share of all sales is never
    gathered into one task.  Groups with no rated sale get a null median.  The rates are stored
    first, so that whatever leads to ``sales`` runs once.
    """
    path = work_path(sales.sparkSession, "rates", unique=True)
    sales.select(*groups, _rate().alias("_rate")).write.parquet(path)
    rated = sales.sparkSession.read.parquet(path)
    counts = rated.groupBy(*groups).agg(F.count(F.lit(1)).alias("sales"), F.count("_rate").alias("rated"))
    median = exact_percentile(rated.where(F.col("_rate").isNotNull()), groups, "_rate", 0.5, name="median_rate")
    return counts.join(median, groups, "left").select(*groups, "sales", "rated", "median_rate")


def project_rate_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count and median price per square metre for each linked project and quarter."""
    s = period(DeedRun(spark, data_dir).linked)
    return rate_summary(s.where(F.col("index").isNotNull() & F.col("quarter").isNotNull()), ["index", "quarter"])


def project_rate_by_quarter_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`project_rate_by_quarter` split by bedroom class (``bhk_br``) within each project.

    A project's median mixes studios with four-bedroom flats; split by class the rates can be
    compared across projects and quarters like for like.  Sales without a class form their
    own null-class group.
    """
    run = DeedRun(spark, data_dir)
    s = period(run.with_bedrooms(run.linked))
    return rate_summary(s.where(F.col("index").isNotNull() & F.col("quarter").isNotNull()),
                        ["index", "quarter", "bhk_br"])


def village_rate_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count and median price per square metre per English village and quarter.

    Only sales that no project claims (no registry, alias or numbered project id) count, so
    the figure describes the village's unbranded stock and can be compared with the project
    rates of :func:`project_rate_by_quarter`.
    """
    s = period(DeedRun(spark, data_dir).linked)
    keep = F.col("index").isNull() & F.col("igr_village").isNotNull() & F.col("quarter").isNotNull()
    return rate_summary(s.where(keep), ["igr_village", "quarter"])


def step_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step's own counts for one run, as ``(metric, value)`` rows.

    Rows dropped at load, rows before and after the deed and sale dedupes, rows per category,
    registry duplicates removed, deeds linked by each step, dates that did not parse, units
    whose floor stayed unknown, and bedroom targets, area tables and matches.
    """
    return rp.union_reports(*_step_reports(DeedRun(spark, data_dir), rp.ALL_STEPS))


def _step_reports(run: DeedRun, steps: tuple[str, ...]) -> list[DataFrame]:
    """The reports of ``steps``; only what they count is computed."""
    raw = run.table("deeds")

    def registry() -> DataFrame:
        return reg.normalise_link_keys(reg.filter_registry(run.table("projects")))

    reports = {
        "load": lambda: rp.load_counts(raw),
        "deeds": lambda: rp.dedupe_counts(load_raw_deeds(raw), run.prepared, "deeds"),
        "categories": lambda: rp.category_counts(run.prepared),
        "sales": lambda: rp.dedupe_counts(run.reshaped.where(F.col("property_category") == "Sale"), run.sales_deduped, "sales"),
        "registry": lambda: rp.registry_duplicates(registry(), reg.dedupe_registry(registry())),
        "links": lambda: rp.link_step_counts(run.linked),
        "dates": lambda: rp.unparsed_dates(period(dd.format_date_cells(raw))),
        "floors": lambda: rp.units_without_floor(_with_described_floor(run)),
        "bedrooms": lambda: rp.bedroom_counts(run.with_bedrooms(run.linked)),
    }
    return [reports[step]() for step in steps]


def _with_described_floor(run: DeedRun) -> DataFrame:
    """Distinct sales with the floor that their description or unit number gives, whatever reviewers set."""
    s = map_floor_words(run.sales_deduped.drop("floor_mapped"), run.table("floor_words"), label_col="floor_no", out_col="_plain_floor")
    return s.withColumn("floor_no", infer_floor(F.col("_plain_floor"), F.col("unit_number")))
