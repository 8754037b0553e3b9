"""Each sale seen against earlier ones: comparable sales nearby, and earlier sales of the same unit.

Both look back a few rows in a group's date order.  A village or unit may hold a large share of
all sales, so no group is sorted in one task: rows get a position in the order of all groups, and
are cut into blocks of ``BLOCK`` positions.  A block's last rows are also given to the next block,
which therefore sees everything its own rows look back on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.operators.keyed import global_positions

BLOCK = 100_000


def with_earlier_rows(rows: DataFrame, groups: Sequence[str], order: Sequence[str], back: int, block: int = BLOCK) -> DataFrame:
    """``rows`` with ``_pos``, ``_block`` and ``_own``; rows with ``_own`` false only serve as earlier rows of their block."""
    if not 0 < back <= block:
        raise ValueError(f"can look back on 1 to {block} rows, not {back}")
    placed = global_positions(rows, [F.col(c) for c in (*groups, *order)], name="_pos")
    own = F.floor(F.col("_pos") / block)
    serves_next = F.col("_pos") % block >= block - back
    blocks = F.when(serves_next, F.array(own, own + 1)).otherwise(F.array(own))
    return placed.withColumn("_block", F.explode(blocks)).withColumn("_own", F.col("_block") == own)


def comparable_sales(sales: DataFrame, n: int = 10, block: int = BLOCK) -> DataFrame:
    """Each sale's rate against the median rate of the ``n`` latest sales before it in its village and property type.

    Only sales with village, type, date and ``rate`` count.  The first sale of a group has 0
    comparables and a null ``comparable_rate`` and ``ratio``.
    """
    groups = ["igr_village", "property_type"]
    usable = sales.select("row_seq", *groups, "transaction_date", "rate").dropna()
    before = Window.partitionBy("_block", *groups).orderBy("_pos").rowsBetween(-n, -1)
    compared = with_earlier_rows(usable, groups, ["transaction_date", "row_seq"], n, block).withColumns({
        "comparables": F.count(F.lit(1)).over(before).cast("int"),
        "comparable_rate": F.percentile("rate", F.lit(0.5)).over(before),
    })
    return compared.where("_own").select("row_seq", *groups, "transaction_date", "rate", "comparables", "comparable_rate",
                                         (F.col("rate") / F.col("comparable_rate")).alias("ratio"))


def resale_history(sales: DataFrame, block: int = BLOCK) -> DataFrame:
    """Number each unit's sales by date and compare each price with that of the sale before.

    A unit is a project ``index``, ``property_type`` and ``unit_number``; sales without index,
    unit number or date are left out.  ``price_ratio`` is null unless both prices are positive.
    """
    unit = ["index", "property_type", "unit_number"]
    usable = (sales.select("row_seq", *unit, "transaction_date", F.col("consideration_amt").alias("price"))
              .dropna(subset=["index", "unit_number", "transaction_date"]))
    placed = with_earlier_rows(usable, unit, ["transaction_date", "row_seq"], 1, block)
    order = Window.partitionBy("_block", *unit).orderBy("_pos")
    earlier = placed.withColumns({"previous_row_seq": F.lag("row_seq").over(order), "previous_price": F.lag("price").over(order)}).where("_own")
    starts = placed.groupBy(*[F.col(c).alias(f"_{c}") for c in unit]).agg(F.min("_pos").alias("_start"))
    same_unit = [earlier[c].eqNullSafe(starts[f"_{c}"]) for c in unit]
    both_positive = (F.col("price") > 0) & (F.col("previous_price") > 0)
    return earlier.join(starts, same_unit).select(
        "row_seq", *unit, "transaction_date", "price", (F.col("_pos") - F.col("_start") + 1).cast("int").alias("sale_number"),
        "previous_row_seq", "previous_price",
        F.when(both_positive, F.col("price").cast("double") / F.col("previous_price").cast("double")).alias("price_ratio"))
