"""Project coordinates from a geocode cache and, for what is still missing, a geocoding service.

The cache is reduced to one row per address before it is joined, so repeated cache keys never
multiply deeds.  Only distinct pending addresses are sent to the service, from ``mapInPandas``
tasks that build the client on the executor.  Each answer gets a status (hit, miss or error),
the statuses are stored before anything joins them, and hits are appended to the cache.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators.keyed import first_per_key, global_positions, in_rounds

ANSWER_SCHEMA = "address string, status string, lat double, lng double"


def address_key(project, village, city):
    """``<project>, <village>, <city in lower case>``; nulls become empty text."""
    return F.concat(F.coalesce(project, F.lit("")), F.lit(", "), F.coalesce(village, F.lit("")), F.lit(", "),
                    F.coalesce(F.lower(city), F.lit("")))


def current_cache(cache: DataFrame) -> DataFrame:
    """One cache row per address: one with a latitude first, then a hand-corrected one, then the newest."""
    rank = F.struct(F.col("project_lat_x").isNotNull(), F.coalesce(F.col("manually_corrected") == "Yes", F.lit(False)),
                    F.col("row_seq"))
    return first_per_key(cache.withColumn("_rank", rank), ["api_call_input"], "_rank", last=True,
                         keep=["row_seq", "project_lat_x", "project_lng_x"])


def cache_health(cache: DataFrame) -> DataFrame:
    """Each cached address with its number of rows and ``state``: ``corrected`` by hand, ``hit`` or ``miss``.

    Only a row with a latitude is a hit or a correction; NaN is none.
    """
    located = F.col("project_lat_x").isNotNull() & ~F.isnan("project_lat_x")
    corrected = F.coalesce(F.col("manually_corrected") == "Yes", F.lit(False))
    state = F.when(F.bool_or(located & corrected), "corrected").when(F.bool_or(located), "hit").otherwise("miss")
    return cache.groupBy("api_call_input").agg(state.alias("state"), F.count(F.lit(1)).alias("cached_rows"))


def fill_from_cache(deeds: DataFrame, cache: DataFrame, address_col: str = "address") -> DataFrame:
    """Registry coordinates where present, else the cached ones (latitude and longitude independently)."""
    c = current_cache(cache).select(F.col("api_call_input").alias("_addr"), F.col("project_lat_x").alias("_clat"),
                                    F.col("project_lng_x").alias("_clng"))
    joined = deeds.join(c, F.col(address_col) == F.col("_addr"), "left")
    return (joined.withColumns({"project_lat": F.coalesce("project_lat", "_clat"),
                                "project_lng": F.coalesce("project_lng", "_clng")})
            .drop("_addr", "_clat", "_clng"))


def pending_addresses(deeds: DataFrame, address_col: str = "address") -> DataFrame:
    """Distinct addresses of deeds still without latitude, with the number of such deeds."""
    return (deeds.where(F.col("project_lat").isNull())
            .groupBy(F.col(address_col).alias("address")).agg(F.count(F.lit(1)).alias("deeds")))


def geocode(pending: DataFrame, client_factory: Callable[[], object], partitions: int = 8) -> DataFrame:
    """Ask the service once per pending address: ``status`` hit, miss or error, with coordinates.

    ``client_factory`` runs on the executor and returns an object whose ``lookup(addresses)``
    takes a list of addresses and returns ``(lat, lng)`` pairs, ``None`` for a miss.  A batch that
    fails is halved until the failing addresses are alone; only they get status ``error``.
    """
    addrs = pending.select("address").distinct()

    def answers(client, addresses: list[str]) -> list[tuple]:
        try:
            found = client.lookup(addresses)
            return [(a, "hit", float(x[0]), float(x[1])) if x is not None else (a, "miss", None, None)
                    for a, x in zip(addresses, found, strict=True)]
        except Exception:
            if len(addresses) == 1:
                return [(addresses[0], "error", None, None)]
            half = len(addresses) // 2
            return answers(client, addresses[:half]) + answers(client, addresses[half:])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            yield pd.DataFrame(answers(client, batch["address"].tolist()), columns=["address", "status", "lat", "lng"])

    return addrs.repartition(partitions, "address").mapInPandas(run, ANSWER_SCHEMA)


def geocode_in_rounds(pending: DataFrame, client_factory: Callable[[], object], path: str, partitions: int = 8,
                      round_size: int = 50_000) -> DataFrame:
    """:func:`geocode` for addresses without a hit or miss under ``path``, stored there round by round.

    A run that is stopped loses one round at most, and the next one asks only for the rest and for
    earlier errors.  Returns one answer for each of ``pending``.
    """
    spark = pending.sparkSession
    stored = lambda: spark.read.schema(ANSWER_SCHEMA).parquet(path)
    # Creates the table if there is none yet.
    spark.createDataFrame([], ANSWER_SCHEMA).write.mode("append").parquet(path)
    wanted = pending.select("address").where(F.col("address").isNotNull()).distinct()
    left = wanted.join(stored().where(F.col("status") != "error"), "address", "left_anti")
    for asked in in_rounds(left, "address", round_size, "address_rounds"):
        geocode(asked, client_factory, partitions).write.mode("append").parquet(path)
    best = stored().withColumn("_order", F.struct(F.col("status") == "error", "status", "lat", "lng"))
    return first_per_key(best, ["address"], "_order", keep=["status", "lat", "lng"]).join(wanted, "address", "left_semi")


def apply_answers(deeds: DataFrame, answers: DataFrame, address_col: str = "address") -> DataFrame:
    """A hit replaces both coordinates of every deed with that address."""
    hits = answers.where(F.col("status") == "hit").select(
        F.col("address").alias("_gaddr"), F.col("lat").alias("_glat"), F.col("lng").alias("_glng"))
    hits = first_per_key(hits, ["_gaddr"], F.struct("_glat", "_glng"))
    joined = deeds.join(hits, F.col(address_col) == F.col("_gaddr"), "left")
    hit = F.col("_gaddr").isNotNull()
    return (joined.withColumns({"project_lat": F.when(hit, F.col("_glat")).otherwise(F.col("project_lat")),
                                "project_lng": F.when(hit, F.col("_glng")).otherwise(F.col("project_lng"))})
            .drop("_gaddr", "_glat", "_glng"))


def new_cache_rows(cache: DataFrame, answers: DataFrame) -> DataFrame:
    """Cache rows to append: hits whose address has no cached latitude, numbered after the cache.

    Numbering ranks only the new hits (one per pending address) after the cache's highest
    ``row_seq``; the cache itself is only aggregated.
    """
    located = cache.where(F.col("project_lat_x").isNotNull()).select(F.col("api_call_input").alias("address")).distinct()
    hits = (answers.where(F.col("status") == "hit").select("address", "lat", "lng")
            .dropDuplicates(["address"]).join(located, "address", "left_anti"))
    top = cache.agg(F.coalesce(F.max("row_seq"), F.lit(0)).alias("_top"))
    ranked = global_positions(hits, [F.col("address")], name="_pos")
    return (ranked.crossJoin(F.broadcast(top))
            .select((F.col("_top") + F.col("_pos")).cast("bigint").alias("row_seq"),
                    F.col("address").alias("api_call_input"),
                    F.col("lat").alias("project_lat_x"), F.col("lng").alias("project_lng_x"),
                    F.lit("No").alias("manually_corrected")))
