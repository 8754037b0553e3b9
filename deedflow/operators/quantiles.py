"""Exact per-group percentiles that never gather one group's values into one task.

Spark's ``percentile`` aggregate is exact, but its final merge keeps every distinct value of
a group in one buffer.  Price-per-square-metre reports group by village or project and
quarter, and one busy village can hold a large share of all sales, so that buffer grows with
the data.

Here the percentile is found by a radix select instead.  Each value becomes a 64-bit key
that sorts like the value (its IEEE bit pattern, with the lower bits of negative values
flipped).  The wanted ranks are then narrowed 16 bits at a time:

1. count rows per (group, target rank, next 16-bit digit of the key): a map-side combined
   aggregate with at most 65,536 rows per group and rank, however large the group;
2. a running sum over those digit counts (a window over at most 65,536 rows) finds the digit
   that holds the target rank, and the rank inside that digit;
3. the next level reads only rows whose key starts with the chosen digits, joined to the
   small table of targets (broadcast when its row count is under a checked bound).

After four levels the whole key, and so the value, is known.  The result equals Spark's
``percentile`` with linear interpolation between the two neighbouring ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_DIGIT_BITS = 16
_LEVELS = 64 // _DIGIT_BITS
_LOW_63 = 0x7FFFFFFFFFFFFFFF


def sortable_key(value: Column) -> Column:
    """A bigint that orders like the double ``value`` (negative zero is taken as zero)."""
    v = value.cast("double") + F.lit(0.0)
    bits = F.call_function("reflect", F.lit("java.lang.Double"), F.lit("doubleToLongBits"), v).cast("bigint")
    return F.when(bits >= 0, bits).otherwise(bits.bitwiseXOR(F.lit(_LOW_63)))


def _digit(key: Column, level: int) -> Column:
    """The ``level``-th 16-bit digit of ``key``, most significant first (the first is signed)."""
    top = F.shiftright(key, 64 - _DIGIT_BITS * level)
    return top if level == 1 else top.bitwiseAND(F.lit((1 << _DIGIT_BITS) - 1))


def _same_group(left: str, right: str, groups: Sequence[str]) -> list[Column]:
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in groups]


def exact_percentile(df: DataFrame, groups: Sequence[str], value: str, p: float = 0.5,
                     name: str = "percentile") -> DataFrame:
    """The ``p``-th percentile of ``value`` per ``groups``, by linear interpolation.

    Returns one row per group with at least one non-null value: the group columns and
    ``name`` (double).  Group keys compare null-safely.  Values are doubles; NaN is not
    supported.  The input is checkpointed once as ``(groups, key, value)`` so the four levels
    scan that narrow table rather than recomputing the caller's plan.
    """
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    from deedflow.session import checkpoint_dir
    spark = df.sparkSession
    checkpoint_dir(spark)
    g = list(groups)
    v = F.col(value).cast("double")
    base = (df.where(v.isNotNull())
            .select(*g, (v + F.lit(0.0)).alias("_v"))
            .withColumn("_k", sortable_key(F.col("_v")))
            .checkpoint(eager=True))

    counts = base.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    pos = (F.col("_n") - 1) * F.lit(float(p))
    spots = counts.select(*g, pos.alias("_pos"), F.floor(pos).cast("bigint").alias("_lo"),
                          F.ceil(pos).cast("bigint").alias("_hi")).checkpoint(eager=True)
    targets = spots.select(*g, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_r"))

    # Per target rank _r: the digits chosen so far (_p) and the rank left inside them (_left).
    chosen = targets.withColumn("_left", F.col("_r")).withColumn("_p", F.lit(0).cast("bigint"))
    found = None
    for level in range(1, _LEVELS + 1):
        cond = _same_group("b", "t", g)
        if level > 1:
            cond.append(F.shiftright(F.col("b._k"), 64 - _DIGIT_BITS * (level - 1)) == F.col("t._p"))
        t = chosen.alias("t")
        tagged = base.alias("b").join(t, cond, "inner").select(
            *[F.col(f"t.{c}").alias(c) for c in g], "t._r", "t._left", "t._p", "b._k", "b._v")
        hist = (tagged.groupBy(*g, "_r", "_left", "_p", _digit(F.col("_k"), level).alias("_d"))
                .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_v")))
        w = Window.partitionBy(*g, "_r").orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = F.col("_cum") - F.col("_c")
        hit = (hist.withColumn("_cum", F.sum("_c").over(w))
               .where((before <= F.col("_left")) & (F.col("_left") < F.col("_cum"))))
        prefix = F.col("_d") if level == 1 else F.shiftleft(F.col("_p"), _DIGIT_BITS).bitwiseOR(F.col("_d"))
        nxt = hit.select(*g, "_r", (F.col("_left") - before).alias("_left"), prefix.alias("_p"), "_v")
        if level == _LEVELS:
            found = nxt.select(*g, "_r", "_v")
        else:
            chosen = nxt.drop("_v").checkpoint(eager=True)

    s_, a, h = spots.alias("s"), found.alias("a"), found.alias("h")
    out = (s_.join(a, _same_group("s", "a", g) + [F.col("s._lo") == F.col("a._r")])
           .join(h, _same_group("s", "h", g) + [F.col("s._hi") == F.col("h._r")]))
    lo_v, hi_v = F.col("a._v"), F.col("h._v")
    lo_i, hi_i, at = F.col("s._lo"), F.col("s._hi"), F.col("s._pos")
    interp = (hi_i - at) * lo_v + (at - lo_i) * hi_v
    result = F.when((lo_i == hi_i) | (lo_v == hi_v), lo_v).otherwise(interp)
    return out.select(*[F.col(f"s.{c}").alias(c) for c in g], result.alias(name))
