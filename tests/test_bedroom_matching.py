"""Bedroom matching against plain-Python statements of the same rules.

The registry's unit-area cells are decoded in Python with ``ast.literal_eval`` (only here, in
the test) and the exact / nearest / retry choice is made with loops.  Deeds are built by the
test: for every listed area, areas on it, just off it, at the tolerance edge and beyond it,
plus null areas and non-Flat buckets.
"""

from __future__ import annotations

import ast

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedflow.operators import bedrooms as bhk
from deedflow.sources.tables import read_table

SKIP = {"UNDEFINED FLATS", "SHOP", "OFFICE", "OTHERS"}


def py_area(a):
    if isinstance(a, (list, dict)) or a is None:
        return None
    s = str(a).strip()
    if s.endswith(".") and not s.endswith(".."):
        s = s[:-1]
    s = s.replace("..", ".")
    try:
        x = float(s)
    except ValueError:
        return None
    if np.isnan(x) or np.isinf(x):
        return None
    return float(np.round(x, 2))


def py_literal(text):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None


def py_flatten(cell):
    """[(label, label_pos, area)] of one registry cell, distinct per (label, area)."""
    if cell is None:
        return []
    outer = py_literal(cell.replace("''", "'").lower())
    if not isinstance(outer, dict):
        return []
    order, areas = [], {}
    for value in outer.values():
        items = py_literal(value) if isinstance(value, str) else value
        if not isinstance(items, list):
            continue
        # Entries within a list of their own name a label but no areas.
        entries = [(e, not isinstance(i, list)) for i in items for e in (i if isinstance(i, list) else [i])]
        for item, has_areas in entries:
            if not isinstance(item, dict):
                continue
            for key, listed in item.items():
                label = str(key).strip().replace(" bhk", "bhk").upper()
                if label not in areas:
                    order.append(label)
                    areas[label] = []
                if has_areas and isinstance(listed, list):
                    areas[label] += [a for a in (py_area(x) for x in listed) if a is not None]
    return sorted({(lab, order.index(lab), a) for lab in order for a in areas[lab]})


def py_canonical(label, keywords):
    k = label.strip().upper()
    if k in ("", "NA", "NULL"):
        return "OTHERS"
    if k in SKIP:
        return k
    hits = [r for r in keywords if r["keywords"] is not None and r["keywords"].strip().upper() == k]
    if hits:
        last = max(hits, key=lambda r: r["row_seq"])
        if last["bhk"] is not None:
            return last["bhk"]
    return k


def py_nearest(cands, area, max_diff):
    best = None
    for lab, pos, a, canon in cands:
        d = abs(a - area)
        if d <= max_diff and (best is None or (d, pos, canon) < best[:3]):
            best = (d, pos, canon)
    return None if best is None else best[2]


def py_match(cands, area, max_diff=5.0):
    area = float(np.round(area, 2))
    exact = [(pos, canon) for lab, pos, a, canon in cands if a == area]
    first = max(exact)[1] if exact else py_nearest(cands, area, max_diff)
    if first is not None and first.upper() in SKIP:
        first = py_nearest([c for c in cands if c[3].upper() not in SKIP], area, max_diff)
    final = None if first is None else first.upper()
    return None if final is None or final in SKIP | {"FLAT"} else final


def _registry(spark, data_dir):
    projects = read_table(spark, data_dir, "projects")
    keywords = [r.asDict() for r in read_table(spark, data_dir, "bhk_keywords").collect()]
    cells = {r["index"]: r["bhk_wise_ca"] for r in projects.select("index", "bhk_wise_ca").collect()}
    return projects, keywords, cells


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flatten_matches_python_decoding(spark, request, which):
    projects, _, cells = _registry(spark, request.getfixturevalue(which))
    got = sorted((r["index"], r["label"], r["label_pos"], r["area"])
                 for r in bhk.flatten_unit_areas(projects).collect())
    want = sorted((idx, lab, pos, a) for idx, cell in cells.items() for lab, pos, a in py_flatten(cell))
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_match_matches_python_rules(spark, request, which):
    projects, keywords, cells = _registry(spark, request.getfixturevalue(which))
    cands = {idx: [(lab, pos, a, py_canonical(lab, keywords)) for lab, pos, a in py_flatten(cell)]
             for idx, cell in cells.items()}
    deeds, seq = [], 0
    for idx, cs in cands.items():
        for _, _, a, _ in cs[:6]:
            for delta in (0.0, 0.004, 1.5, -2.25, 5.0, -5.0, 5.01, 40.0):
                seq += 1
                deeds.append((seq, str(idx), "Flat", a + delta))
        seq += 1
        deeds.append((seq, str(idx), "Flat", None))
        seq += 1
        deeds.append((seq, str(idx), "Shop", 50.0))
    df = spark.createDataFrame(deeds, "row_seq bigint, index string, property_type string, net_carpet_area_sqmt double")
    out = bhk.assign_bedroom_class(df, projects, read_table(spark, request.getfixturevalue(which), "bhk_keywords"))
    got = {r["row_seq"]: (r["bhk_target"], r["bhk_matched"]) for r in out.collect()}
    for s, idx, bucket, area in deeds:
        cs = cands[int(idx)]
        target = bucket == "Flat" and area is not None and len(cs) > 0
        want = py_match(cs, area) if target else None
        assert got[s] == (target, want), (s, idx, bucket, area)


def test_labels_in_a_nested_list_keep_their_place(spark):
    cell = """{'a': "[[{'shop': [10]}], {'1 bhk': [40, '45..5', 'x']}, {'2 bhk': [[60]]}, {'3 bhk': [90.5]}]"}"""
    df = spark.createDataFrame([(1, cell), (2, "nan"), (3, None), (4, "{}")], "index bigint, bhk_wise_ca string")
    assert sorted(map(tuple, bhk.flatten_unit_areas(df).collect())) == [(1, "1BHK", 1, 40.0), (1, "1BHK", 1, 45.5), (1, "3BHK", 3, 90.5)] == sorted((1, *r) for r in py_flatten(cell))
