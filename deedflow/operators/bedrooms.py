"""Bedroom class (BHK) of sale deeds.

1. The registry's unit-area cells are decoded into (project, label, label_pos, area) rows.
2. Each linked Flat sale is matched against its project's candidates: an exact area first (the
   last label wins), else the nearest area within a tolerance (the first label wins), retrying
   without shop/office/undefined labels.  Candidates are grouped into one array per project
   and joined to the deeds by project id, so a popular project costs one array per deed and no
   deeds-by-areas shuffle; the choice is made with higher-order array functions in the JVM.
3. Flats still unlabelled take an area band whose edges come from registry-wide percentiles.
4. Everything else falls back to its property bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.areas import round2
from deedflow.functions.literals import (
    LIST_OF_INVENTORY, LIST_OF_NESTED_MAPS, LIST_OF_STRING_MAPS, STRING_LIST, STRING_MAP, decode, python_literal_as_json, repair_number,
)
from deedflow.functions.text import strip_ws
from deedflow.operators.keyed import first_per_key
from deedflow.operators.quantiles import exact_percentile

# Labels that never count as a bedroom class: a match on them is retried without them.
SKIP_LABELS = ["UNDEFINED FLATS", "SHOP", "OFFICE", "OTHERS"]
# Label texts that mean "no label".
EMPTY_LABELS = ["", "NA", "NULL"]
DEFAULT_MAX_DIFF = 5.0
BAND_LABELS = ["<1BHK", "1BHK", "2BHK", "3BHK", ">3BHK"]
PERCENTILE_LABELS = ["1BHK", "2BHK", "3BHK"]
UNMAPPED_PERCENTILE_LABEL = "UNDEFINED OTHERS"


def listed_units(cell):
    """The unit labels of a registry's unit-area cell in listing order, each with its areas.

    A label within a list of its own lists no areas, nor does one whose areas are a list of lists.
    Text that can't be decoded gives null.
    """
    def units(entries, with_areas: bool):
        areas = lambda e: F.array_compact(F.transform(decode(e["value"], STRING_LIST), lambda a: round2(repair_number(a))))
        return F.transform(F.map_entries(entries), lambda e: F.struct(
            F.upper(F.regexp_replace(F.trim(e["key"]), " bhk", "bhk")).alias("label"),
            (F.coalesce(areas(e), F.array()) if with_areas else F.array()).cast("array<double>").alias("areas")))

    def item(text):
        alone = units(decode(text, STRING_MAP), True)
        within = F.flatten(F.transform(F.array_compact(decode(text, LIST_OF_STRING_MAPS)), lambda m: units(m, False)))
        return F.when(text.startswith("["), within).otherwise(alone)

    parts = F.map_values(decode(F.lower(F.regexp_replace(cell, "''", "'")), STRING_MAP))
    items = F.flatten(F.array_compact(F.transform(parts, lambda part: decode(part, STRING_LIST))))
    return F.flatten(F.array_compact(F.transform(items, item)))


def listed_inventory(cell):
    """The sold-unit cell as phases, each a list of labels with their areas and counts."""
    return F.transform_values(decode(python_literal_as_json(cell), STRING_MAP), lambda _, phase: decode(phase, LIST_OF_INVENTORY))


def flatten_unit_areas(projects: DataFrame) -> DataFrame:
    """(index, label, label_pos, area) rows from the nested unit-area cells, in listing order."""
    labelled = projects.select("index", F.posexplode(listed_units(F.col("bhk_wise_ca"))).alias("seen", "unit")).select("index", "seen", "unit.label", "unit.areas")
    first_seen = labelled.groupBy("index", "label").agg(F.min("seen").alias("seen"))
    positions = first_seen.select(
        "index", "label", (F.dense_rank().over(Window.partitionBy("index").orderBy("seen")) - 1).cast("int").alias("label_pos"))
    areas = labelled.select("index", "label", F.explode("areas").alias("area")).where(~F.isnan("area"))
    return positions.join(areas.dropDuplicates(["index", "label", "area"]), ["index", "label"]) \
        .select("index", "label", "label_pos", "area")


def keyword_table(keywords: DataFrame, target: str, strip_all_spaces: bool = False) -> DataFrame:
    """One row per normalised keyword (the latest row wins) with its ``target`` column."""
    k = F.upper(F.regexp_replace(F.col("keywords"), r"\s", "") if strip_all_spaces else strip_ws(F.col("keywords")))
    t = F.upper(strip_ws(F.col(target))) if strip_all_spaces else F.col(target)
    return first_per_key(keywords.select(k.alias("keyword"), t.alias("target"), "row_seq"), ["keyword"], "row_seq",
                         last=True, keep=["target"])


def canonical_labels(labels: DataFrame, keywords: DataFrame) -> DataFrame:
    """Canonical bedroom label of each distinct listed label (keyword table column ``bhk``)."""
    distinct = labels.select("label").distinct()
    k = F.upper(strip_ws(F.col("label")))
    kw = keyword_table(keywords, "bhk")
    joined = distinct.withColumn("_k", k).join(kw, F.col("_k") == F.col("keyword"), "left")
    canonical = (F.when(F.col("_k").isin(*EMPTY_LABELS), F.lit("OTHERS"))
                 .when(F.col("_k").isin(*SKIP_LABELS), F.col("_k"))
                 .otherwise(F.coalesce(F.col("target"), F.col("_k"))))
    return joined.select("label", canonical.alias("canonical"))


def project_candidates(projects: DataFrame, keywords: DataFrame) -> DataFrame:
    """One row per project: its array of (label_pos, label, canonical, area) candidates."""
    flat = flatten_unit_areas(projects)
    canon = canonical_labels(flat, keywords)
    cand = flat.join(canon, "label")
    return cand.groupBy("index").agg(
        F.array_sort(F.collect_list(F.struct("label_pos", "label", "canonical", "area"))).alias("candidates"))


def _nearest(cands, area, max_diff):
    """(canonical) of the candidate with the smallest |area - a| <= max_diff, first label on ties."""
    scored = F.transform(cands, lambda c: F.struct(F.abs(c["area"] - area).alias("d"), c["label_pos"].alias("p"),
                                                  c["canonical"].alias("canonical")))
    within = F.filter(scored, lambda s: s["d"] <= max_diff)
    return F.array_min(within)["canonical"]


def match_bhk(df: DataFrame, area_col: str = "net_carpet_area_sqmt", max_diff: float = DEFAULT_MAX_DIFF) -> DataFrame:
    """Add ``bhk_exact`` and ``bhk_matched`` for rows carrying a ``candidates`` array.

    Exact: candidates listing the area rounded to 2; the greatest ``label_pos`` wins.  Else the
    nearest area within ``max_diff``, the smallest ``label_pos`` winning ties.  A skip-label
    winner is retried among the other labels.  Skip labels and ``FLAT`` end as null.
    """
    area = round2(F.col(area_col))
    cands = F.col("candidates")
    exact = F.array_max(F.transform(F.filter(cands, lambda c: c["area"] == area),
                                    lambda c: F.struct(c["label_pos"].alias("p"), c["canonical"].alias("canonical"))))
    bhk_exact = exact["canonical"]
    first = F.coalesce(bhk_exact, _nearest(cands, area, F.lit(max_diff)))
    keep = F.filter(cands, lambda c: ~F.upper(c["canonical"]).isin(*SKIP_LABELS))
    retried = F.when(F.upper(first).isin(*SKIP_LABELS), _nearest(keep, area, F.lit(max_diff))).otherwise(first)
    final = F.upper(retried)
    return df.withColumns({
        "bhk_exact": bhk_exact,
        "bhk_matched": F.when(~final.isin(*SKIP_LABELS, "FLAT"), final),
    })


def explode_inventory(projects: DataFrame) -> DataFrame:
    """(index, phase, label, area) per listed sold-unit entry whose value has exactly two numbers."""
    text = python_literal_as_json(F.col("carpet_wise_total_sold_units"))
    phases = projects.select("index", F.explode(decode(text, STRING_MAP)).alias("phase", "ptext"))
    items = phases.select("index", "phase", F.explode(decode(F.col("ptext"), LIST_OF_NESTED_MAPS)).alias("item"))
    labels = items.select("index", "phase", F.explode("item").alias("label", "by_area"))
    areas = labels.select("index", "phase", "label", F.explode("by_area").alias("area_text", "counts"))
    return (areas.where(F.size(decode(F.col("counts"), STRING_LIST)) == 2)
            .select("index", "phase", "label", F.col("area_text"),
                    F.trim(F.col("area_text")).try_cast("double").alias("area")))


def bhk_area_percentiles(projects: DataFrame, keywords: DataFrame) -> DataFrame:
    """Registry-wide p10 and p90 (linear, rounded to 2) of 1, 2 and 3 bedroom unit areas."""
    inv = explode_inventory(projects).withColumn("_k", F.upper(F.regexp_replace("label", r"\s", "")))
    kw = keyword_table(keywords, "final_bhk", strip_all_spaces=True)
    mapped = inv.join(kw, F.col("_k") == F.col("keyword"), "left").withColumn(
        "label", F.coalesce(F.col("target"), F.lit(UNMAPPED_PERCENTILE_LABEL)))
    decimal = F.regexp_like(F.col("area_text"), F.lit(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"))
    kept = mapped.where(decimal & F.col("label").isin(*PERCENTILE_LABELS))
    # Each label holds about a third of all listed units, so the exact percentiles are found by
    # a radix select rather than one aggregate buffer per label.
    p10 = exact_percentile(kept, ["label"], "area", 0.1, name="p10")
    p90 = exact_percentile(kept, ["label"], "area", 0.9, name="p90")
    return p10.join(p90, "label").select("label", round2(F.col("p10")).alias("p10"), round2(F.col("p90")).alias("p90"))


def bhk_band_edges(percentiles: DataFrame) -> DataFrame:
    """Exactly one row of band edges e1..e4; all null unless 1BHK, 2BHK and 3BHK all have data."""
    def v(label, c):
        return F.max(F.when(F.col("label") == label, F.col(c)))
    row = percentiles.agg(v("1BHK", "p10").alias("a10"), v("1BHK", "p90").alias("a90"), v("2BHK", "p10").alias("b10"),
                          v("2BHK", "p90").alias("b90"), v("3BHK", "p10").alias("c10"), v("3BHK", "p90").alias("c90"),
                          F.count_distinct(F.when(F.col("label").isin(*PERCENTILE_LABELS), F.col("label"))).alias("n"))
    full = F.col("n") == 3
    return row.select(F.when(full, F.col("a10")).alias("e1"), F.when(full, (F.col("a90") + F.col("b10")) / 2).alias("e2"),
                      F.when(full, (F.col("b90") + F.col("c10")) / 2).alias("e3"), F.when(full, F.col("c90")).alias("e4"))


def band_for(area, e1, e2, e3, e4):
    """The first band [low, high) holding the area: <1BHK, 1BHK, 2BHK, 3BHK, >3BHK."""
    edges = [(F.lit(0.0), e1), (e1, e2), (e2, e3), (e3, e4), (e4, F.lit(float("inf")))]
    out = F.when(area.isNull() | (area < 0) | e1.isNull(), F.lit(None))
    for label, (lo, hi) in zip(BAND_LABELS, edges):
        out = out.when((area >= lo) & (area < hi), F.lit(label))
    return out


def finalise_bhk(matched, band, bucket):
    """Matched label, else band, else bucket (blank counts as missing), upper-cased."""
    def present(c):
        return F.when(strip_ws(c) != "", c)
    return F.upper(F.coalesce(present(matched), present(band), bucket))


def assign_bedroom_class(sales: DataFrame, projects: DataFrame, keywords: DataFrame, *, index_col: str = "index",
                         bucket_col: str = "property_type", area_col: str = "net_carpet_area_sqmt",
                         max_diff: float = DEFAULT_MAX_DIFF) -> DataFrame:
    """Add ``bhk_target``, ``n_candidates``, ``bhk_exact``, ``bhk_matched``, ``bhk_band`` and ``bhk_br``."""
    cands = project_candidates(projects, keywords).select(
        index_text_col(F.col("index")).alias("_pidx"), "candidates")
    joined = sales.join(cands, F.col(index_col) == F.col("_pidx"), "left").drop("_pidx")
    target = ((F.col(bucket_col) == "Flat") & F.col(area_col).isNotNull() & F.col("candidates").isNotNull()
              & (F.size("candidates") > 0))
    joined = joined.withColumn("bhk_target", F.coalesce(target, F.lit(False)))
    joined = joined.withColumn("n_candidates", F.when(F.col("bhk_target"), F.size(F.array_distinct(F.transform(
        "candidates", lambda c: F.struct(c["label"], c["area"]))))).otherwise(F.lit(0)).cast("bigint"))
    joined = joined.withColumn("candidates", F.when(F.col("bhk_target"), F.col("candidates")))
    joined = match_bhk(joined, area_col, max_diff)
    edges = F.broadcast(bhk_band_edges(bhk_area_percentiles(projects, keywords)))
    joined = joined.crossJoin(edges)
    band = F.when((F.col(bucket_col) == "Flat") & F.col("bhk_matched").isNull(),
                  band_for(F.col(area_col), F.col("e1"), F.col("e2"), F.col("e3"), F.col("e4")))
    joined = joined.withColumn("bhk_band", band).drop("e1", "e2", "e3", "e4", "candidates")
    return joined.withColumn("bhk_br", finalise_bhk(F.col("bhk_matched"), F.col("bhk_band"), F.col(bucket_col)))


def index_text_col(index):
    from deedflow.operators.registry import index_text
    return index_text(index)
