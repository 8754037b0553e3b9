"""Connected components of a link table by alternating star contractions.

Each round links every node to the smallest neighbour of its larger and then of its smaller
neighbours, until all components are stars around their smallest node.  Links stay in tables;
only a checksum of each round's links reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.stored import stored


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with the least ``v`` of each ``u``.

    The join is on another expression of ``u`` than the grouping, so it has shuffles of its own,
    which adaptive execution can split at a node with very many links.
    """
    least = links.groupBy("u").agg(F.min("v").alias("least")).select(F.negative("u").alias("key"), "least")
    return links.withColumn("key", F.negative("u")).join(least, "key").drop("key")


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every linked node that isn't the smallest itself.

    Ids must be integers.  Repeated links and links of a node to itself do no harm.
    """
    def checksum(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links")
    before, now = None, checksum(edges)
    while now != before:
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        larger = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        smaller = _with_least(larger)
        edges = stored(smaller.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).where("u > v").distinct(), "links")
        before, now = now, checksum(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
