"""Area texts, reviewed units and other single-value rules on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from deedflow.functions.areas import area_phrases, area_text, land_area_to_sqm, phrase_to_sqm
from deedflow.functions.dates import parse_day_first
from deedflow.functions.literals import repair_number
from deedflow.functions.text import first_integer
from deedflow.operators.sales import net_carpet_area
from tests.conftest import one_col_frame


def values(spark, rule, texts):
    rows = one_col_frame(spark, texts).select("i", rule("t").alias("v")).collect()
    return [r["v"] for r in sorted(rows)]


def test_area_phrase_and_square_metres(spark):
    texts = ["कार्पेट क्षेत्र 45.5 चौ.मी", "carpet nothing", "1,076.4 चौ. फूट कार्पेट"]
    carpet = values(spark, lambda c: phrase_to_sqm(area_phrases(area_text(c))["carpet_area"]), texts)
    assert carpet == [45.5, None, pytest.approx(100)]


def test_units(spark):
    texts = ["193. 122 चौ.मी", "20 sq. mtr", "107.64 sq.ft", "10.764 रेरा कार्पेट", "45", "१२ वर्ग मीटर"]
    assert values(spark, phrase_to_sqm, texts) == [193.122, 20, pytest.approx(10), pytest.approx(1), None, 12]


def test_land_area(spark):
    texts = ["1,234.5 चौ.मी", "NaN", "inf", "2 हेक्टर . आर", "४५.५", "none"]
    assert values(spark, land_area_to_sqm, texts) == [1234.5, None, None, 20000, 45.5, None]


def test_listed_numbers_and_digits(spark):
    assert values(spark, repair_number, ["45..5", "45.5.", "45..", "x"]) == [45.5, 45.5, 45, None]
    assert values(spark, first_integer, ["A-೧೨", "１２３", "x"]) == [12, 123, None]


def test_trailing_time_is_dropped(spark):
    dates = values(spark, parse_day_first, ["3/4/2024 10:30:00 AM", "3/4/2024", "31/02/2022"])
    assert [str(d) for d in dates] == ["2024-04-03", "2024-04-03", "None"]


def test_unknown_city_stops_the_job(spark):
    area = {c: F.lit(10.0) for c in ("carpet_area_sqmt", "buildup_area_sqmt", "saleable_area_sqmt", "other_area_sqmt", "terrace_area_sqmt", "balcony_area_sqmt")}
    with pytest.raises(PySparkException):
        net_carpet_area(spark.createDataFrame([("Nagpur",)], "city string").withColumns(area)).collect()
