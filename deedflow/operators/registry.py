"""Linking sale deeds to the project registry.

The cascade is: exact (name, location) equi-join against the deduplicated registry; then an
equi-join against the exploded alias lists (one row per name and alternative location, the
lowest id winning); then sequential ids for reviewed projects that are not registered.  All
three are joins on equality keys, so Spark can hash-partition both sides; no step compares a
deed with every registry row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.text import collapse_ws, normalise_key, strip_ws
from deedflow.operators.keyed import first_per_key, global_positions

UNREGISTERED_FIRST_NUMBER = 101
UNREGISTERED_TAG = "nr"
VILLAGE_PARTS = 8
# Above any 64-bit id.
ID_RANGE = Decimal(10**19)


def filter_registry(projects: DataFrame) -> DataFrame:
    """Drop registry rows whose name, trimmed, is ``0``; nameless rows stay."""
    return projects.where(~strip_ws(F.col("modified_project_name")).eqNullSafe("0"))


def normalise_link_keys(projects: DataFrame) -> DataFrame:
    """Add ``name_key``, ``location_key`` and ``aliases_text``: title-cased, stripped, ``Nan``/empty null."""
    return projects.withColumns({
        "name_key": normalise_key("modified_project_name"),
        "location_key": normalise_key("rera_location"),
        "aliases_text": normalise_key("rera_location_v1"),
    })


def dedupe_registry(keyed: DataFrame) -> DataFrame:
    """One registry row per (name_key, location_key), nulls equal: the lowest ``index``."""
    return first_per_key(keyed, ["name_key", "location_key"], "index",
                         keep=["index", "project_lat", "project_lng", "aliases_text"]) \
        .select("index", "name_key", "location_key", "project_lat", "project_lng", "aliases_text")


def registry_aliases(registry: DataFrame) -> DataFrame:
    """One row per (name_key, alias): the lowest index among rows listing that alternative location.

    ``aliases_text`` counts only when it starts with ``[``; it is read as a list of quoted names.
    """
    listed = _listed_locations(F.col("aliases_text"))
    rows = (registry.where(F.col("name_key").isNotNull())
            .select("name_key", "index", "project_lat", "project_lng", F.explode(listed).alias("alias"))
            .withColumn("alias", strip_ws(F.col("alias")))
            .where(F.col("alias").isNotNull()))
    return first_per_key(rows, ["name_key", "alias"], "index", keep=["index", "project_lat", "project_lng"])


def _listed_locations(aliases_text):
    """The alternative locations of a registry row; text that doesn't start with ``[`` lists none."""
    return F.when(aliases_text.startswith("["), F.from_json(aliases_text, "array<string>"))


def suggest_links(unlinked: DataFrame, registry: DataFrame) -> DataFrame:
    """For each name and village of ``unlinked`` sales, the project of that village with the most similar name.

    ``unlinked`` has ``name_key`` and ``village_key``; rows where one is null are left out.
    ``registry`` comes from :func:`dedupe_registry`; a project counts for its location and its
    alternative ones.  Similar means the fewest letters to insert, delete or replace, whatever
    the case and the width of gaps; ties go to the lowest id.

    The first comparison is with projects that start alike.  Its best distance limits how much
    longer or shorter a better name can be, so the second joins only names of such lengths.  A
    village's projects are split into parts, so that a large village isn't one task.
    """
    plain = lambda name: F.lower(collapse_ws(name))
    names = (unlinked.where(F.col("name_key").isNotNull() & F.col("village_key").isNotNull())
             .groupBy("name_key", "village_key").agg(F.count(F.lit(1)).alias("sales"))
             .withColumn("_name", plain("name_key")).withColumn("_start", F.substring("_name", 1, 3)))
    places = F.array_union(F.array("location_key"), F.coalesce(F.transform(_listed_locations(F.col("aliases_text")), strip_ws), F.array()))
    listed = (registry.where(F.col("name_key").isNotNull())
              .select("index", plain("name_key").alias("_listed"), F.explode(places).alias("_place"))
              .groupBy("_place", "_listed").agg(F.min("index").alias("index"))
              .withColumns({"_begin": F.substring("_listed", 1, 3), "_length": F.length("_listed"), "_part": F.pmod(F.xxhash64("_listed"), F.lit(VILLAGE_PARTS))}))
    key, village = ["name_key", "village_key"], F.col("village_key") == F.col("_place")
    distance = F.levenshtein("_name", "_listed")
    alike = names.join(listed, village & (F.col("_start") == F.col("_begin"))).groupBy(*key).agg(F.min(distance).alias("_bound"))
    # Without such a project, turning one name into the other takes no more steps than the longer one has letters.
    longest = listed.groupBy(F.col("_place").alias("village_key")).agg(F.max("_length").alias("_longest"))
    bounded = (names.join(alike, key, "left").join(longest, "village_key")
               .withColumn("_bound", F.coalesce("_bound", F.greatest(F.length("_name"), F.col("_longest"))))
               .withColumn("_span", F.explode(F.sequence(F.greatest(F.length("_name") - F.col("_bound"), F.lit(0)), F.least(F.length("_name") + F.col("_bound"), F.col("_longest")))))
               .withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(VILLAGE_PARTS - 1)))))
    # Distance and id in one number, so that the minimum is taken by a hash aggregate while rows are joined.
    ranked = distance.cast("decimal(38,0)") * F.lit(ID_RANGE) + F.col("index")
    best = (bounded.join(listed, village & (F.col("_span") == F.col("_length")) & (F.col("_slice") == F.col("_part")))
            .groupBy(*key).agg(F.min(ranked.cast("decimal(38,0)")).alias("_best"))
            .select(*key, (F.col("_best") % F.lit(ID_RANGE)).cast("bigint").alias("index"),
                    F.floor(F.col("_best") / F.lit(ID_RANGE)).cast("int").alias("distance")))
    known = registry.select("index", F.col("name_key").alias("suggested_name"))
    return names.select(*key, "sales").join(best, key, "left").join(known, "index", "left").select(*key, "sales", "index", "suggested_name", "distance")


def link_exact(sales: DataFrame, registry: DataFrame, name_col: str = "name_key",
               location_col: str = "village_key") -> DataFrame:
    """Add ``index``, ``project_lat``, ``project_lng`` of the registry row with equal name and location."""
    r = registry.select(F.col("name_key").alias("_n"), F.col("location_key").alias("_l"),
                        F.col("index").alias("_index"), F.col("project_lat").alias("_lat"),
                        F.col("project_lng").alias("_lng"))
    joined = sales.join(r, (F.col(name_col) == F.col("_n")) & (F.col(location_col) == F.col("_l")), "left")
    return joined.drop("_n", "_l")


def link_alias(linked: DataFrame, aliases: DataFrame, name_col: str = "name_key",
               location_col: str = "village_key") -> DataFrame:
    """Fill still-unlinked deeds from the alias table (name equal, location one of the aliases)."""
    a = aliases.select(F.col("name_key").alias("_an"), F.col("alias").alias("_aa"),
                       F.col("index").alias("_aindex"), F.col("project_lat").alias("_alat"),
                       F.col("project_lng").alias("_alng"))
    cond = F.col("_index").isNull() & (F.col(name_col) == F.col("_an")) & (F.col(location_col) == F.col("_aa"))
    joined = linked.join(a, cond, "left")
    return (joined.withColumns({
        "_step": F.when(F.col("_index").isNotNull(), F.lit("exact")).when(F.col("_aindex").isNotNull(), F.lit("alias")),
        "_index": F.coalesce("_index", "_aindex"),
        "_lat": F.when(F.col("_index").isNotNull(), F.col("_lat")).otherwise(F.col("_alat")),
        "_lng": F.when(F.col("_index").isNotNull(), F.col("_lng")).otherwise(F.col("_alng")),
    }).drop("_an", "_aa", "_aindex", "_alat", "_alng"))


def number_unregistered(unlinked_reviewed: DataFrame, name_col: str = "name_key",
                        village_col: str = "village_key", city_col: str = "city",
                        first_number: int = UNREGISTERED_FIRST_NUMBER) -> DataFrame:
    """Sequential ids for distinct (city, name, village) keys, by their lowest ``row_seq``.

    The id is the city's lower-cased initial, ``nr`` and the number, e.g. ``mnr101``; each city
    numbers from ``first_number``.  Null names and villages are keys of their own.  Only the
    distinct keys (one row per unregistered project, not per deed) are ranked.  A city may hold
    most of them, so the rank is a position in the total (city, first row) order, computed over
    range partitions, minus the position where the city starts.
    """
    keys = (unlinked_reviewed.groupBy(city_col, name_col, village_col)
            .agg(F.min("row_seq").alias("first_row_seq")))
    ranked = global_positions(keys, [F.col(city_col), F.col("first_row_seq")], name="_pos")
    starts = ranked.groupBy(city_col).agg(F.min("_pos").alias("_start")).withColumnRenamed(city_col, "_city")
    ranked = ranked.join(starts, ranked[city_col].eqNullSafe(starts["_city"])).drop("_city")
    n = F.col("_pos") - F.col("_start") + 1
    prefix = F.concat(F.lower(F.substring(F.col(city_col), 1, 1)), F.lit(UNREGISTERED_TAG))
    return (ranked.withColumn("index", F.concat(prefix, (n + first_number - 1).cast("string")))
            .select(city_col, name_col, village_col, "first_row_seq", "index"))


def carry_over_ids(keys: DataFrame, known: DataFrame) -> DataFrame:
    """Ids for this run's unregistered projects: those of ``known`` stay, new projects are numbered on.

    Both frames have ``city``, ``project_name``, ``igr_village`` (nulls are values) and ``index``;
    ``keys`` also has ``first_row_seq``, which orders the new ones.  ``known`` holds every id ever
    given, so a project that is gone keeps its number to itself.
    """
    names = ["city", "project_name", "igr_village"]
    old = known.select(*[F.col(c).alias(f"_{c}") for c in names], F.col("index").alias("_index"))
    marked = keys.select(*names, "first_row_seq").join(old, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names], "left")
    kept = marked.where("_index is not null").select(*names, F.col("_index").alias("index"), F.lit(False).alias("is_new"))
    new = number_unregistered(marked.where("_index is null").withColumnRenamed("first_row_seq", "row_seq"), "project_name", "igr_village")
    number = lambda c: F.regexp_extract(c, "[0-9]+$", 0).cast("bigint")
    last = known.groupBy(F.col("city").alias("_city")).agg(F.max(number("index")).alias("_last"))
    shift = F.coalesce(F.col("_last") - (UNREGISTERED_FIRST_NUMBER - 1), F.lit(0))
    numbered = new.join(last, F.col("city").eqNullSafe(F.col("_city")), "left")
    index = F.concat(F.regexp_replace("index", "[0-9]+$", ""), (number("index") + shift).cast("string"))
    return kept.unionByName(numbered.select(*names, index.alias("index"), F.lit(True).alias("is_new")))


def index_text(index):
    """A numeric id as integer text (``7.0`` gives ``7``); other ids unchanged."""
    as_num = index.cast("string").try_cast("double")
    return F.when(as_num.isNotNull() & (as_num == F.floor(as_num)),
                  F.floor(as_num).cast("decimal(38,0)").cast("string")).otherwise(index.cast("string"))


def link_projects(sales: DataFrame, projects: DataFrame, name_col: str = "project_name",
                  village_col: str = "igr_village", reviewed_col: str = "manual_processed",
                  city_col: str = "city") -> DataFrame:
    """Add ``index`` (text), ``project_lat``, ``project_lng`` and ``link_step`` to each sale.

    Registry: zero names dropped, keys normalised, one row per key (lowest id).  Steps: exact
    match, alias match, then numbered ids for reviewed unregistered projects, shared by every
    unlinked deed with the same (city, name, village).
    """
    registry = dedupe_registry(normalise_link_keys(filter_registry(projects)))
    keyed = sales.withColumns({"name_key": normalise_key(name_col), "village_key": normalise_key(village_col)})
    step1 = link_exact(keyed, registry)
    step2 = link_alias(step1, registry_aliases(registry))
    unlinked_reviewed = step2.where(F.col("_index").isNull() & (F.col(reviewed_col) == "Yes"))
    numbered = number_unregistered(unlinked_reviewed, city_col=city_col).select(
        F.col(city_col).alias("_c"), F.col("name_key").alias("_nk"), F.col("village_key").alias("_vk"),
        F.col("index").alias("_synthetic"))
    cond = (F.col("_index").isNull() & F.col(city_col).eqNullSafe(F.col("_c"))
            & F.col("name_key").eqNullSafe(F.col("_nk")) & F.col("village_key").eqNullSafe(F.col("_vk")))
    step3 = step2.join(numbered, cond, "left")
    return (step3.withColumns({
        "index": F.coalesce(index_text(F.col("_index")), F.col("_synthetic")),
        "project_lat": F.col("_lat"),
        "project_lng": F.col("_lng"),
        "link_step": F.coalesce(F.col("_step"), F.when(F.col("_synthetic").isNotNull(), F.lit("unregistered"))),
    }).drop("_index", "_lat", "_lng", "_step", "_c", "_nk", "_vk", "_synthetic"))
