"""Numbered project ids stay with their projects from run to run."""

from __future__ import annotations

from deedflow.operators.registry import carry_over_ids


def test_known_ids_stay_and_new_ones_follow(spark):
    known = spark.createDataFrame([("Mumbai", "Old", "Worli", "mnr101"), ("Mumbai", "Gone", None, "mnr102")],
                                  "city string, project_name string, igr_village string, index string")
    keys = spark.createDataFrame([("Mumbai", "Old", "Worli", 9), ("Mumbai", "Later", None, 8), ("Mumbai", None, None, 3), ("Thane", "First", "Kopri", 1)],
                                 "city string, project_name string, igr_village string, first_row_seq long")
    given = carry_over_ids(keys, known)
    assert {(r["project_name"], r["index"], r["is_new"]) for r in given.collect()} == {
        ("Old", "mnr101", False), (None, "mnr103", True), ("Later", "mnr104", True), ("First", "tnr101", True)}
    again = carry_over_ids(keys, known.unionByName(given.where("is_new").drop("is_new")))
    assert {(r["project_name"], r["index"]) for r in again.collect()} == {(r["project_name"], r["index"]) for r in given.collect()}
    assert not again.where("is_new").count()
