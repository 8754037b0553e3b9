"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a full hash.

Each step looks only at rows whose group in the step before has a second member.  The groups
still open are kept as a bitmap of fixed size, so the text itself is never shuffled to find
them, and the full hash is computed only for rows that share length and beginning with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.keyfilter import in_bitmap, key_bitmap

HEAD_CHARS = 128


def _open_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with ``__open``: whether another row may share ``__length`` and ``__head``."""
    def repeated(candidates: DataFrame, *key: str) -> DataFrame:
        return candidates.groupBy(*key).count().where("count > 1")

    sized = rows.withColumn("__length", F.octet_length("__text"))
    by_length = in_bitmap(sized, key_bitmap(repeated(sized, "__length"), "__length"), "__same_length", "__length")
    headed = by_length.withColumn("__head", F.when(F.col("__same_length"), F.xxhash64(F.substring("__text", 1, HEAD_CHARS))))
    heads = repeated(headed.where("__same_length"), "__length", "__head")
    marked = in_bitmap(headed, key_bitmap(heads, "__length", "__head"), "__hit", "__length", "__head")
    return marked.withColumn("__open", F.col("__same_length") & F.col("__hit")).drop("__hit", "__same_length")


def _prepared(docs: DataFrame, text: str) -> DataFrame:
    return docs.withColumn("__text", F.coalesce(F.col(text), F.lit("")))


def mark_copies(docs: DataFrame, *carry: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Texts are equal when identical byte for byte; null counts as empty.  ``keep_id`` is the
    largest id among equal texts and ``kept`` says whether this row has it, so rows that repeat
    both id and text share the mark.  Other columns of ``docs`` are not returned.  An empty
    table gives an empty result.
    """
    rows = _open_rows(_prepared(docs, text).select(F.col(doc_id).alias("__id"), "__text", F.struct(F.lit(0), *carry).alias("__carry")))
    alone = rows.where("not __open").select("__id", "__carry", F.col("__id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    several = rows.where("__open").select("__id", "__carry", "__length", F.sha2("__text", 256).alias("__full"))
    groups = several.groupBy("__length", "__full").agg(F.max("__id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Joining on the hash alone gives the join shuffles of its own, which adaptive execution can split at a hot text.
    both = alone.unionByName(several.drop("__length").join(groups.drop("__length"), "__full").select("__id", "__carry", "keep_id", "group_size"))
    names = both.schema["__carry"].dataType.names[1:]
    return both.select(F.col("__id").alias(doc_id), "keep_id", "group_size", F.col("__id").eqNullSafe(F.col("keep_id")).alias("kept"),
                       *[F.col("__carry")[n].alias(n) for n in names])


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one whole row for each distinct text: the one with the largest id.

    Null and empty texts are one text.  Of rows that repeat id and text, one stays.
    """
    rows = _open_rows(_prepared(docs, text).withColumn("__row", F.struct(*[F.col(f"`{c}`") for c in docs.columns])))
    alone = rows.where("not __open").select("__row")
    first = (rows.where("__open").groupBy("__length", F.sha2("__text", 256))
             .agg(F.max_by("__row", F.struct(F.col(doc_id), F.xxhash64("__row"))).alias("__row")))
    return alone.unionByName(first.select("__row")).select("__row.*")
