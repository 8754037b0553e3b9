"""A fixed-size bitmap of keys that thins out rows before a shuffle.

The bitmap is a table of at most ``WORDS`` rows of 64 bits, so it can always be broadcast.  A row
whose key is in the set always passes; another passes now and then, and more often the more keys
there are.  Use it only where a later exact step removes those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 18
WORDS = 1 << WORD_BITS


def key_bitmap(keys: DataFrame, *key: Column | str) -> DataFrame:
    """The bitmap of the keys in ``keys``."""
    return (keys.select(F.xxhash64(*key).alias("h"))
            .select(F.expr(f"shiftrightunsigned(h, {64 - WORD_BITS})").alias("__word"),
                    F.expr("shiftleft(1L, cast(h & 63 as int))").alias("bit"))
            .groupBy("__word").agg(F.bit_or("bit").alias("__bits")))


def in_bitmap(rows: DataFrame, bitmap: DataFrame, name: str, *key: Column | str) -> DataFrame:
    """Add the boolean ``name``: whether the row's key may be in the bitmap."""
    return (rows.withColumn("__h", F.xxhash64(*key))
            .withColumn("__word", F.expr(f"shiftrightunsigned(__h, {64 - WORD_BITS})"))
            .join(F.broadcast(bitmap), "__word", "left")
            .withColumn(name, F.expr("coalesce(getbit(__bits, cast(__h & 63 as int)) = 1, false)"))
            .drop("__h", "__word", "__bits"))


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` but those whose ``key`` is in ``keys``; only rows that the bitmap lets through are shuffled."""
    marked = in_bitmap(rows, key_bitmap(keys, key), "__hit", key)
    return marked.where("not __hit").drop("__hit").unionByName(marked.where("__hit").drop("__hit").join(keys.select(key), key, "left_anti"))
