"""Comparable sales and resales against plain loops, with blocks small enough to cut groups."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from statistics import median

import pytest

from deedflow.operators.valuation import comparable_sales, resale_history


def made_up_sales(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(days=pick.randrange(20))
    return [(i, pick.choice(["Worli", "Worli", "Worli", "Bandra", None]), pick.choice(["Flat", "Shop"]), pick.choice([None, day(), day(), day()]),
             pick.choice([None, 1.5, 2.0, 7.25]), pick.choice(["7", "7", "mnr101", None]), pick.choice([101, 102, None]),
             pick.choice([None, Decimal("0.00"), Decimal("10.50"), Decimal("21.00")])) for i in range(120)]


SCHEMA = ("row_seq long, igr_village string, property_type string, transaction_date date, rate double, index string, unit_number long, "
          "consideration_amt decimal(18,2)")


@pytest.mark.parametrize("block", [4, 1000])
def test_comparable_sales(spark, block):
    sales = made_up_sales(1)
    usable = sorted((s[1], s[2], s[3], s[0], s[4]) for s in sales if None not in s[1:5])
    expected = {}
    for i, (village, kind, _, seq, rate) in enumerate(usable):
        rates = [r[4] for r in usable[:i] if r[:2] == (village, kind)][-4:]
        middle = median(rates) if rates else None
        expected[seq] = (len(rates), middle, rate / middle if rates else None)
    found = comparable_sales(spark.createDataFrame(sales, SCHEMA), n=4, block=block).collect()
    assert {r["row_seq"]: (r["comparables"], r["comparable_rate"], r["ratio"]) for r in found} == expected
    assert len(found) == len(expected)


@pytest.mark.parametrize("block", [3, 1000])
def test_resale_history(spark, block):
    sales = made_up_sales(2)
    expected, last = {}, {}
    for s in sorted((s for s in sales if None not in (s[3], s[5], s[6])), key=lambda s: (s[3], s[0])):
        number, seq, price = last.get((s[5], s[2], s[6]), (0, None, None))
        ratio = float(s[7]) / float(price) if s[7] and price else None
        expected[s[0]] = (number + 1, seq, price, ratio)
        last[s[5], s[2], s[6]] = (number + 1, s[0], s[7])
    found = resale_history(spark.createDataFrame(sales, SCHEMA), block=block).collect()
    assert {r["row_seq"]: (r["sale_number"], r["previous_row_seq"], r["previous_price"], r["price_ratio"]) for r in found} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert comparable_sales(none).count() == resale_history(none).count() == 0
