"""Description rules checked row by row against plain-Python statements of the same rules.

The Python versions below are deliberately naive (string methods and ``re``) and are run over
every description of the small generated tables and of the odd-rows copy.
"""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from deedflow.operators import description as desc
from deedflow.operators.deeds import title_case_description
from deedflow.sources.tables import read_table

UNIT_WORDS = ["सदनिका ", "अपार्टमेंट ", "अपार्टमेन्ट ", "फ्लॅट", "दुकाम", "ऑॅफीस", "ऑफीस", "ऑफिस", "युनिट ", "शॉप",
              "प्रिमायसेस", "दुकान", "रूम", "रुम"]


def py_unit(text):
    if text is None:
        return None, None
    t = re.sub(r"\s+", " ", text)
    m = re.search("(" + "|".join(re.escape(w) for w in UNIT_WORDS) + ").*?[0-9]+", t)
    if not m:
        return None, None
    phrase = m.group(0)
    d = re.search(r"\d+", phrase.split(",")[0])
    return phrase, (int(d.group(0)) if d else None)


def py_block(text):
    if text is None:
        return None
    m = re.search(r"ब्लॉक नं[: \t ]*([^,\r\n]*)", text)
    if not m:
        return None
    v = m.group(1).strip()
    return v or None


def py_pincode(text):
    if text is None:
        return None
    m = re.search(r"(?<!\d)\d{6}(?!\d)", text)
    return int(m.group(0)) if m else None


@pytest.fixture(scope="module", params=["sf001", "odd"])
def described(spark, request):
    data_dir = request.getfixturevalue(request.param)
    raw = read_table(spark, data_dir, "deeds")
    titled = title_case_description(raw.withColumn("original", F.col("propertydescription")))
    out = desc.add_block(desc.add_floor_unit_type(titled)).select(
        "row_seq", "original", "propertydescription", "floor_phrase", "floor_no", "unit_phrase", "unit_number",
        "property_type", "unit_no", "block_no", desc.pincode(F.col("purchaserparty")).alias("pincode"),
        "purchaserparty")
    return out.toPandas()


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def test_title_case_matches_python(described):
    for orig, got in zip(described["original"], described["propertydescription"]):
        assert _none(got) == (None if _none(orig) is None else orig.title())


# Descriptions made up for the test, with the phrase cut out of each.
FLOOR_PHRASES = [
    ("abcdefghijklmnopqrst मजला, xyz", "ghijklmnopqrst मजला"),
    ("too short मजला", None),
    ("मजला 0123456789 मजला b", "जला 0123456789 मजला"),
    ("0123456789 01234 फ्लोअर 5", "23456789 01234 फ्लोअर"),
    ("0123456789 'ab'\u00a0 \n\"cd\" मजल्यावर", "23456789 ab cd मजल्यावर"),
    ("0123456789012345 माळा नं: 12, इमारतीचे", "माळा नं: 12, इमारती"),
    ("0123456789012345 माळा नं: 1", None),
    ("माळा क्र 7, abcdefgh 0123 माळा x", "माळा क्र 7, abcdefg"),
    ("no such word in this text at all", None),
    ("", None),
    (None, None),
]


def test_floor_phrase(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(FLOOR_PHRASES)], "i int, text string")
    got = {r[0]: r[1] for r in rows.select("i", desc.floor_phrase(F.col("text"))).collect()}
    assert [got[i] for i in range(len(FLOOR_PHRASES))] == [phrase for _, phrase in FLOOR_PHRASES]


# Phrases made up for the test, one or two for each rule, with the label they stand for.
FLOOR_LABELS = [
    ("माळा नं: 12, इमारत", "12"),
    ("माळा नं 12", None),
    ("सदनिका, 3 रा मजला", "3 मजला"),
    ("इमारत क्र 4,पाचवा मजला,", "पाचवा मजला"),
    ("रूम 7 5th फ्लोअर वर", "5th फ्लोअर"),
    ("5thफ्लोअर", None),
    ("ए विंग, स्टिल्ट लेवल, पार्किंग", " स्टिल्ट लेवल"),
    ("तळ", "तळ"),
    (None, None),
]


def test_floor_label_rules(spark):
    rows = spark.createDataFrame([(i, phrase) for i, (phrase, _) in enumerate(FLOOR_LABELS)], "i int, phrase string")
    got = {r[0]: r[1] for r in rows.select("i", desc.floor_label(F.col("phrase"))).collect()}
    assert [got[i] for i in range(len(FLOOR_LABELS))] == [label for _, label in FLOOR_LABELS]


def test_unit_phrase_and_number(described):
    for text, phrase, number in zip(described["propertydescription"], described["unit_phrase"], described["unit_number"]):
        p, n = py_unit(_none(text))
        assert _none(phrase) == p
        assert (None if _none(number) is None else int(number)) == n


def test_block(described):
    for text, block in zip(described["propertydescription"], described["block_no"]):
        assert _none(block) == py_block(_none(text))


def test_pincode(described):
    for text, pin in zip(described["purchaserparty"], described["pincode"]):
        assert (None if _none(pin) is None else int(pin)) == py_pincode(_none(text))


def test_unit_label_shape(described):
    for ptype, number, label in zip(described["property_type"], described["unit_number"], described["unit_no"]):
        if _none(number) is None:
            assert _none(label) is None
        elif _none(ptype) is None:
            assert label == str(int(number))
        else:
            assert label == f"{ptype} no. {int(number)}"


def test_hand_cases(spark):
    rows = [
        ("१०४ सदनिका नं: ए-1004, 10 वा मजला, इमारत",),
        ("दुकान नं. ०९०४ (904), तळ मजला",),
        ("x" * 20 + "माळा नं: 5, इमारतीचे नाव: नील",),
        ("ऑफिस नं. 12 लेवल 3, इमारत",),
        ("abc" * 6 + " तिसरा फ्लोअर, इमारत",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "propertydescription string").withColumn("row_seq", F.lit(1))
    got = desc.add_floor_unit_type(df).select("floor_no", "unit_number", "property_type").collect()
    assert got[0]["unit_number"] == 1004 and got[0]["floor_no"] == "10 मजला" and got[0]["property_type"] == "Flat"
    assert got[1]["unit_number"] == 904 and got[1]["property_type"] == "Shop"
    assert got[2]["floor_no"] == "5"
    assert got[3]["property_type"] == "Office"
    assert got[4]["floor_no"] == "तिसरा फ्लोअर"
    assert got[5]["floor_no"] is None and got[5]["property_type"] is None


def test_descriptions_are_searched_in_one_pass(spark):
    deeds = spark.range(1).select(F.col("id").cast("string").alias("propertydescription"))
    plan = desc.add_floor_unit_type(deeds)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search(r"regexp\w*\(propertydescription", plan)
