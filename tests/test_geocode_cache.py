"""Geocoding through the cache and a stand-in service: one ask per pending address, hits cached once.

The addresses, coordinates and the geocoder below are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from deedflow.operators import geocode as geo

ANSWERS = {"Sky Tower, Kalgaon, thane": (19.2, 73.1), ", Navawadi, thane": (19.3, 73.2)}


class TableGeocoder:
    def lookup(self, addresses):
        return [ANSWERS.get(a) for a in addresses]


def _deeds(spark):
    rows = [
        (1, "Sky Tower, Kalgaon, thane", None, None),      # pending, service hit
        (2, "Sky Tower, Kalgaon, thane", None, None),      # same key: asked once
        (3, ", Navawadi, thane", None, None),              # nameless key, service hit
        (4, "Lake View, Kalgaon, thane", None, None),      # cache has a miss then a hit
        (5, "Old Mill, Kalgaon, thane", None, None),       # cache miss only, service miss
        (6, "Registry Park, Navawadi, thane", 19.9, None),  # registry latitude wins, longitude from cache
        (7, "sky tower, kalgaon, thane", None, None),      # other case: a different key
    ]
    return spark.createDataFrame(rows, "row_seq bigint, address string, project_lat double, project_lng double")


def _cache(spark):
    rows = [
        (10, "Lake View, Kalgaon, thane", None, None, "No"),
        (11, "Lake View, Kalgaon, thane", 19.5, 73.5, "No"),
        (12, "Old Mill, Kalgaon, thane", None, None, "No"),
        (13, "Registry Park, Navawadi, thane", 18.0, 72.0, "No"),
        (14, "Registry Park, Navawadi, thane", 18.1, 72.1, "Yes"),
    ]
    return spark.createDataFrame(
        rows, "row_seq bigint, api_call_input string, project_lat_x double, project_lng_x double, manually_corrected string")


def test_geocode_round_and_rerun(spark):
    base = tempfile.mkdtemp(prefix="geocode-")
    cache_path = os.path.join(base, "cache")
    _cache(spark).write.parquet(cache_path)

    filled = geo.fill_from_cache(_deeds(spark), spark.read.parquet(cache_path))
    coords = {r.row_seq: (r.project_lat, r.project_lng) for r in filled.collect()}
    assert coords[4] == (19.5, 73.5)
    assert coords[6] == (19.9, 72.1)

    pending = geo.pending_addresses(filled)
    assert {r.address: r.deeds for r in pending.collect()} == {
        "Sky Tower, Kalgaon, thane": 2, ", Navawadi, thane": 1, "Old Mill, Kalgaon, thane": 1,
        "sky tower, kalgaon, thane": 1}

    answers_path = os.path.join(base, "answers")
    geo.geocode(pending, TableGeocoder, partitions=2).write.parquet(answers_path)
    answers = spark.read.parquet(answers_path)
    statuses = {r.address: r.status for r in answers.collect()}
    assert len(statuses) == answers.count() == 4
    assert statuses["Sky Tower, Kalgaon, thane"] == "hit" and statuses["Old Mill, Kalgaon, thane"] == "miss"

    done = {r.row_seq: (r.project_lat, r.project_lng) for r in geo.apply_answers(filled, answers).collect()}
    assert done[1] == done[2] == (19.2, 73.1)
    assert done[3] == (19.3, 73.2)
    assert done[5] == (None, None) and done[7] == (None, None)

    old_top = 14
    added = geo.new_cache_rows(spark.read.parquet(cache_path), answers)
    added.write.mode("append").parquet(cache_path)
    cache = spark.read.parquet(cache_path)
    new = cache.where(F.col("row_seq") > old_top).collect()
    assert sorted(r.api_call_input for r in new) == [", Navawadi, thane", "Sky Tower, Kalgaon, thane"]
    assert {r.manually_corrected for r in new} == {"No"}
    assert len({r.row_seq for r in cache.collect()}) == cache.count() == 7

    # Appending the same hits again adds nothing; a rerun asks only what is still unlocated.
    assert geo.new_cache_rows(cache, answers).count() == 0
    again = geo.pending_addresses(geo.fill_from_cache(_deeds(spark), cache))
    assert {r.address for r in again.collect()} == {"Old Mill, Kalgaon, thane", "sky tower, kalgaon, thane"}
