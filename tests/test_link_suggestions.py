"""The registry link and its suggestions on made-up projects, against a plain comparison of all names."""

from __future__ import annotations

import random

from deedflow.operators.registry import dedupe_registry, filter_registry, link_projects, normalise_link_keys, suggest_links

REGISTRY = "index bigint, modified_project_name string, rera_location_v1 string, rera_location string, project_lat double, project_lng double"


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_cascade_takes_exact_then_alias_then_numbered_ids(spark):
    projects = spark.createDataFrame([
        (5, "Sun  Park", None, "Vashi", 1.0, 2.0), (3, " lake view ", "['Kalgaon', 'Airoli']", "Vashi", 3.0, 4.0),
        (9, "LAKE VIEW", "['Airoli']", "Belapur", 5.0, 6.0), (7, "Lake View", None, "Vashi", 7.0, 8.0), (1, "0", None, "Vashi", 9.0, 9.0)], REGISTRY)
    sales = spark.createDataFrame([
        (1, "lake view", "vashi", "No", "Thane"),       # exact; the lower of two ids
        (2, "Lake View", "Airoli", "No", "Thane"),      # by alternative location; the lower of two ids
        (3, "Hill Top", "Airoli", "No", "Thane"),       # unreviewed, but shares the name of deed 4
        (4, "hill top", "Airoli", "Yes", "Thane"),
        (5, "Other", "Airoli", "No", "Thane"),
        (6, None, "Vashi", "Yes", "Thane"),             # a reviewed deed without a name is numbered, too
        (7, "0", "Vashi", "No", "Thane")], "row_seq bigint, project_name string, igr_village string, manual_processed string, city string")
    got = {r["row_seq"]: (r["index"], r["project_lat"], r["link_step"]) for r in link_projects(sales, projects).collect()}
    assert got == {1: ("3", 3.0, "exact"), 2: ("3", 3.0, "alias"), 3: ("tnr101", None, "unregistered"), 4: ("tnr101", None, "unregistered"),
                   5: (None, None, None), 6: ("tnr102", None, "unregistered"), 7: (None, None, None)}


def test_suggestions_equal_comparing_all_names(spark):
    rng = random.Random(7)
    name = lambda: "".join(rng.choice("abc ") for _ in range(rng.randrange(1, 9))).strip() or "a"
    villages = ["Vashi", "Airoli", "Belapur"]
    projects = [(i, name(), f"['{rng.choice(villages)}']" if i % 3 else None, rng.choice(villages), None, None) for i in range(60)]
    registry = dedupe_registry(normalise_link_keys(filter_registry(spark.createDataFrame(projects, REGISTRY))))
    wanted = [(name().title(), rng.choice([*villages, "Elsewhere"])) for _ in range(50)] + [(None, "Vashi"), ("A", None)]
    got = {(r["name_key"], r["village_key"]): (r["sales"], r["index"], r["distance"])
           for r in suggest_links(spark.createDataFrame(wanted, "name_key string, village_key string"), registry).collect()}
    known = [(r["index"], " ".join(r["name_key"].lower().split()), (r["location_key"], r["aliases_text"] or "")) for r in registry.collect()]
    want = {}
    for key in set(wanted):
        if None not in key:
            near = min(((_distance(" ".join(key[0].lower().split()), n), i) for i, n, (at, others) in known if key[1] == at or f"'{key[1]}'" in others), default=(None, None))
            want[key] = (wanted.count(key), near[1], near[0])
    assert got == want
