"""Numbers, digits and model replies at the edges of their rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deedflow.functions.areas import first_number, land_area_to_sqm
from deedflow.functions.text import first_integer, title_case
from deedflow.operators.replies import parse_model_replies


@pytest.mark.parametrize("text, number", [("1e3", 1000.0), ("-2.5", -2.5), (" +7 ", 7.0), ("RERA-45.5", 45.5), ("12-14", 12.0), ("1,200.5 sq", 1200.5),
                                          ("2 e3", 2.0), ("x", None), ("", None), ("४५.५", 45.5), (".5", 0.5), ("5.", 5.0)])
def test_first_number(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(first_number("t")).first()[0] == number


def test_land_area_after_a_hyphen_is_positive(spark):
    df = spark.createDataFrame([("RERA-45.5 चौ.मी",), ("0.02 हेक्टर . आर",), (None,)], "t string")
    assert [r[0] for r in df.select(land_area_to_sqm("t")).collect()] == [45.5, 200.0, None]


def test_digits_of_any_script(spark):
    # Mathematical bold digits lie above U+FFFF.
    df = spark.createDataFrame([("flat \U0001D7CF\U0001D7D0",), ("१२",), ("12",)], "t string")
    assert {r[0] for r in df.select(first_integer("t")).collect()} == {12}


def test_title_case_of_plain_words_and_all_other_text(spark):
    texts = ["aakash VIHAR phase 2", "  two  gaps ", "phase4b", "phase4 B", "o'neil-park", "tower\n", "tower\nb", "12 a", "ABC9", "", " ", "ǆ one", "गंगा tower", "a\u00a0b", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(title_case("t")).collect()] == [t and t.title() for t in texts]


def test_only_one_whole_object_is_a_reply(spark):
    replies = ['{"project_name_en": "A , ,B", "Block No": null}', '```json\n{"Block No": "C"}\n```', '{"a": 1} {"x": 1}', '{"a": 1} trailing }', '{"a": 1}, {"x": 1}',
               '[{"a": 1}]', "{}", "", None, '{"a": {"b": [1, 2]}}', "{'a': 1}"]
    df = spark.createDataFrame([(i, r, "ok") for i, r in enumerate(replies)], "row_seq bigint, reply string, status string")
    got = {r["row_seq"]: r for r in parse_model_replies(df).collect()}
    assert [i for i, r in got.items() if r["parsed"]] == [0, 1, 6, 9]
    assert got[0]["project_name_en"] == "A,B" and got[0]["has_block"] and got[0]["block_no"] is None
    assert got[1]["block_no"] == "C" and not got[2]["has_block"]
