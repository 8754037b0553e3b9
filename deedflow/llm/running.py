"""Running totals within groups of any size, without one task per group.

A window over a whole group puts the group in one task.  Here each group is cut into ``SLICES``
slices by a hash of its ordering columns; a slice's offset is the sum of the slices before it,
and the window runs within a slice.  The order is therefore fixed by the rows alone: a
recomputed task gives the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024


def running_total(rows: DataFrame, group: str, order: Sequence[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``group`` that come earlier.

    ``group`` must not be null.  Rows that tie in ``order`` must be alike, else their order is open.
    """
    sliced = rows.withColumns({"__slice": F.pmod(F.xxhash64(*order), F.lit(SLICES)), "__amount": amount})
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(group, "__slice").agg(F.sum("__amount").alias("__sum"))
               .select(group, "__slice", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset")))
    within = Window.partitionBy(group, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Rows of few numbers shuffle so small that they would be broadcast, however many they are.
    return (sliced.join(offsets.hint("merge"), [group, "__slice"])
            .withColumn(name, F.col("__offset") + F.coalesce(F.sum("__amount").over(within), F.lit(0)))
            .drop("__slice", "__amount", "__offset"))
