"""Sale-side cleaning of stage three: reviews, repeated sales, areas, floors and buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.areas import land_area_to_sqm, round2
from deedflow.functions.text import strip_ws, title_case
from deedflow.operators.keyed import drop_repeats, first_per_key, lookup
from deedflow.schemas import SALE_IDENTITY

# Reviewed fields that a correction may set.
REVIEW_FIELDS = ["project_name", "unit_no", "property_type_raw", "floor_no", "net_carpet_area_sqmt", "location"]

# Saleable area divided by this factor gives carpet area, per city; built-up uses one factor.
SALEABLE_FACTOR = {"mumbai": 1.45, "thane": 1.4, "pune": 1.35}
BUILDUP_FACTOR = 1.2

# Raw property types grouped into the published buckets; anything else is Others.
BUCKETS = {"Flat": ["Flat", "Apartment", "Flat/Shop", "Duplex"], "Shop": ["Shop", "Showroom"], "Office": ["Office"]}

DEFAULT_TRANSACTION_TYPE = "Sale Agreement"


def merge_reviews(deeds: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per deed: the latest non-null value of each reviewed field, and ``manual_processed``.

    Latest means the newest ``reviewed_at``, then the higher ``correction_id``.  Corrections for
    unknown deeds are ignored; deeds without corrections get nulls and ``No``.
    """
    when_set = {f: F.when(F.col(f).isNotNull(), F.struct("reviewed_at", "correction_id")) for f in REVIEW_FIELDS}
    per_deed = corrections.groupBy("row_seq").agg(
        *[F.max_by(F.col(f), when_set[f]).alias(f) for f in REVIEW_FIELDS],
        F.lit(True).alias("_reviewed"))
    out = deeds.select("row_seq").join(per_deed, "row_seq", "left")
    return out.select("row_seq", *REVIEW_FIELDS,
                      F.when(F.col("_reviewed"), F.lit("Yes")).otherwise(F.lit("No")).alias("manual_processed"))


def dedupe_sales(sales: DataFrame, keys: list[str] | None = None, source: DataFrame | None = None,
                 digests: DataFrame | None = None) -> DataFrame:
    """Keep the first sale (lowest ``row_seq``) of each group of identical transactions.

    ``source`` may hold the same sales where fewer steps lead to ``keys``, or ``digests`` their stored
    digests, see :func:`drop_repeats`.
    """
    return drop_repeats(sales, keys or SALE_IDENTITY, "row_seq", source, digests)


def saleable_factor(city):
    """The city's saleable-to-carpet factor; an unknown city stops the job with an error."""
    c = F.lower(F.trim(city))
    out = F.when(c == "mumbai", F.lit(SALEABLE_FACTOR["mumbai"]))
    for name in ("thane", "pune"):
        out = out.when(c == name, F.lit(SALEABLE_FACTOR[name]))
    return out.otherwise(F.raise_error(F.concat(F.lit("no saleable factor for city "), F.coalesce(city, F.lit("NULL")))))


def check_cities(deeds: DataFrame) -> None:
    """Fail if a deed's city has no saleable factor."""
    deeds.agg(F.max(saleable_factor(F.col("city")))).collect()


def net_carpet_area(df: DataFrame, review_col: str | None = None) -> DataFrame:
    """Add ``net_carpet_area_sqmt`` (and ``terrace_sqmt`` / ``balcony_sqmt``).

    First non-null of carpet, built-up / 1.2, saleable / city factor and other, rounded to 2,
    halves to even.  A review value (``review_col``) that converts to square metres replaces it.
    """
    derived = round2(F.coalesce(
        F.col("carpet_area_sqmt"),
        F.col("buildup_area_sqmt") / F.lit(BUILDUP_FACTOR),
        F.col("saleable_area_sqmt") / F.col("_factor"),
        F.col("other_area_sqmt"),
    ))
    # Every row's city is checked, also where another area is used.
    df = df.withColumn("_factor", saleable_factor(F.col("city")))
    if review_col is not None:
        derived = F.coalesce(land_area_to_sqm(F.col(review_col)), derived)
    return df.where(F.col("_factor") > 0).withColumns({
        "net_carpet_area_sqmt": derived,
        "terrace_sqmt": F.col("terrace_area_sqmt"),
        "balcony_sqmt": F.col("balcony_area_sqmt"),
    }).drop("_factor")


def map_floor_words(df: DataFrame, floor_words: DataFrame, label_col: str = "floor_no",
                    out_col: str = "floor") -> DataFrame:
    """Floor number by exact whole-label lookup in the floor word table; a miss is null."""
    dim = first_per_key(floor_words.select(F.col("label").alias("_label"), F.col("floor_no").alias("_floor")), ["_label"], "_floor")
    out = lookup(df, dim, [(label_col, "_label")])
    return out.withColumn(out_col, F.col("_floor")).drop("_floor")


def infer_floor(floor, number):
    """Keep a known floor; else ``n // 100`` for a three- or four-digit unit with ``n % 100 < 50``."""
    ok = number.between(100, 9999) & (F.pmod(number, F.lit(100)) < 50)
    return F.coalesce(floor, F.when(ok, F.floor(number / 100).cast("bigint").cast("string")))


def bucket_property_type(raw):
    """Group a raw property type into Flat, Shop, Office or Others."""
    t = title_case(strip_ws(raw))
    out = None
    for bucket, names in BUCKETS.items():
        out = F.when(t.isin(*names), F.lit(bucket)) if out is None else out.when(t.isin(*names), F.lit(bucket))
    return out.otherwise(F.lit("Others"))


def sale_defaults(df: DataFrame, review_location: str = "review_location") -> DataFrame:
    """``location`` (review, else English village), default transaction type, title-cased city."""
    return df.withColumns({
        "location": F.coalesce(F.col(review_location), F.col("igr_village")),
        "transaction_type": F.coalesce(F.col("transaction_type"), F.lit(DEFAULT_TRANSACTION_TYPE)),
        "city": title_case(F.col("city")),
    })


def audit_area_range(sales: DataFrame, area_col: str = "net_carpet_area_sqmt") -> DataFrame:
    """Counts of implausible areas (under 5, over 3000), missing areas and all rows; removes nothing."""
    a = F.col(area_col)
    return sales.agg(F.count_if(a < 5).alias("below_5"), F.count_if(a > 3000).alias("above_3000"),
                     F.count_if(a.isNull()).alias("missing"), F.count(F.lit(1)).alias("total"))


# Net carpet areas outside these bounds (square metres) are implausible for one unit.
AREA_PLAUSIBLE_MIN = 5
AREA_PLAUSIBLE_MAX = 3000


def _blank(name: str):
    return F.coalesce(strip_ws(F.col(name)) == "", F.lit(True))


def review_queue(extracted: DataFrame, corrections: DataFrame) -> DataFrame:
    """Sale deeds a reviewer should look at first, with the reasons why.

    A deed is queued when its extracted project name is missing, its net carpet area is
    missing or outside the plausible bounds, or its floor label is missing, and no correction
    for it exists yet.  ``reason_count`` orders the queue (more reasons first).  Reviewed deeds
    are removed by an anti join on ``row_seq`` against the distinct corrected deeds.
    """
    sales = net_carpet_area(extracted.where(F.col("property_category") == "Sale"))
    a = F.col("net_carpet_area_sqmt")
    reasons = F.array_compact(F.array(
        F.when(_blank("project_name_en"), F.lit("no project name")),
        F.when(a.isNull(), F.lit("no area")),
        F.when(a < AREA_PLAUSIBLE_MIN, F.lit(f"area under {AREA_PLAUSIBLE_MIN} sqm")),
        F.when(a > AREA_PLAUSIBLE_MAX, F.lit(f"area over {AREA_PLAUSIBLE_MAX} sqm")),
        F.when(_blank("floor_no"), F.lit("no floor")),
    ))
    reviewed = corrections.select("row_seq").distinct()
    queued = (sales.join(reviewed, "row_seq", "left_anti")
              .select("row_seq", "project_name_en", "net_carpet_area_sqmt", "floor_no", reasons.alias("reasons")))
    return queued.where(F.size("reasons") > 0).withColumn("reason_count", F.size("reasons"))


def reviewer_workload(corrections: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Corrections, distinct deeds and non-null fields of each reviewer.

    ``reviewers`` names at most one reviewer for a correction; corrections without one share a
    row with a null ``reviewer_id``.
    """
    filled = sum((F.col(f).isNotNull().cast("bigint") for f in REVIEW_FIELDS), F.lit(0))
    work = corrections.join(reviewers.select("correction_id", "reviewer_id"), "correction_id", "left")
    per_deed = work.groupBy("reviewer_id", "row_seq").agg(F.count(F.lit(1)).alias("n"), F.sum(filled).alias("filled"))
    return per_deed.groupBy("reviewer_id").agg(F.sum("n").alias("corrections"), F.count(F.lit(1)).alias("deeds"), F.sum("filled").alias("fields"))
