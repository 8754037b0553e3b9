"""Primitives shared by many steps: first/last row per key and size-checked lookup joins.

*First per key* is written as a grouped ``min_by`` per wanted column instead of a
``row_number`` window.  The aggregate is combined map-side, so a hot key (one village or
one popular project holding a large share of rows) is reduced inside each task before the
shuffle, and only one row per key and task crosses the network.  A window would instead send
every row of the hot key to one task and sort it there.

Lookup tables are broadcast only when their size is known to be under a bound: the planner's
size estimate against ``spark.sql.autoBroadcastJoinThreshold``, re-checked by adaptive
execution on the real size at run time.  A larger table is joined by a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# So many row numbers take less than 100 MB in an executor.
BROADCAST_REPEATS = 2_000_000


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: str | Column, *, last: bool = False,
                  keep: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the row with the lowest ``order``.

    ``last=True`` keeps the highest instead.  ``keep`` names the carried columns (default: all
    columns that are not keys).  The result has the key columns followed by the kept ones.
    ``order`` must be unique within a key (end a struct with a unique column if needed): each
    kept column is its own ``min_by``, so every value comes from the one winning row, and
    columns a later step never reads are pruned out of the aggregate and the shuffle.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    pick = F.max_by if last else F.min_by
    order_col = F.col(order) if isinstance(order, str) else order
    return df.groupBy(*keys).agg(*[pick(F.col(c), order_col).alias(c) for c in keep])


def row_digest(keys: Sequence[str]) -> Column:
    """SHA-256 of the columns ``keys``; null differs from every value and equals null."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in keys])), 256)


def store_digests(df: DataFrame, order: str, **digests: Column) -> DataFrame:
    """Write ``order`` and the hex ``digests`` of each row under the shared work folder, and read them back."""
    from deedflow.session import work_path
    path = work_path(df.sparkSession, "digests", unique=True)
    df.select(order, *[F.unhex(digest).alias(name) for name, digest in digests.items()]).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def drop_repeats(df: DataFrame, keys: Sequence[str], order: str, source: DataFrame | None = None,
                 digests: DataFrame | None = None) -> DataFrame:
    """``df`` without the rows that equal an earlier row in ``keys``, nulls equal; ``order`` is unique and never null.

    Repeats are found in a stored table of digests and ``order`` alone.  The rows themselves are
    neither grouped nor sorted by their texts: they only lose the few repeats in an anti-join,
    which is a broadcast up to ``BROADCAST_REPEATS`` of them.  ``source`` may hold the same rows as
    ``df`` where fewer steps lead to ``keys``, or ``digests`` their stored ``digest`` and ``order``.
    """
    from deedflow.session import work_path
    spark = df.sparkSession
    repeats = work_path(spark, "repeats", unique=True)
    if digests is None:
        digests = store_digests(df if source is None else source, order, digest=row_digest(keys))
    narrow = digests.select("digest", F.col(order).alias("place"))
    first = narrow.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    narrow.join(first, "digest").where("place > first").select(F.col("place").alias(order)).write.parquet(repeats)
    later = spark.read.parquet(repeats)
    if later.count() <= BROADCAST_REPEATS:
        later = F.broadcast(later)
    return df.join(later, order, "left_anti").select(*df.columns)


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], *, null_safe: bool = False) -> DataFrame:
    """Left join ``df`` to a lookup ``dim`` that has one row per key; the row count is unchanged.

    ``on`` pairs a column of ``df`` with a column of ``dim``.  The key columns of ``dim`` are
    dropped from the result.  No broadcast is forced: the planner broadcasts ``dim`` when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution
    re-checks the real size at run time; a larger table is joined by a shuffle join.  Where ``dim``
    is grouped by its key (:func:`first_per_key`), the planner leaves the join out, and all that
    ``df`` computes for it, when nothing reads the columns that it adds.
    """
    right = dim.alias("_dim")
    left = df.alias("_l")
    conds = [(F.col(f"_l.{a}").eqNullSafe(F.col(f"_dim.{b}")) if null_safe else F.col(f"_l.{a}") == F.col(f"_dim.{b}"))
             for a, b in on]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    dim_keys = {b for _, b in on}
    extra = [c for c in dim.columns if c not in dim_keys]
    return left.join(right, cond, "left").select("_l.*", *[F.col(f"_dim.{c}") for c in extra])


def global_positions(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                     name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order`` without funnelling rows into one task.

    Rows are range-partitioned and sorted on ``order``; a monotonically increasing id then grows
    in the total order (its upper bits are the partition).  The frame is checkpointed to fix
    those ids, each partition's row count is aggregated (one row per partition), and a running
    sum over that tiny table gives every partition its offset.  ``order`` must be total (end
    with a unique column) for the positions to be deterministic.
    """
    spark = df.sparkSession
    from deedflow.session import checkpoint_dir
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), 33))
              .checkpoint(eager=True))
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    out = ranked.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("bigint")) \
        .drop("_mid", "_part", "_offset")


def in_rounds(requests: DataFrame, key: str, size: int, name: str) -> Iterator[DataFrame]:
    """``requests`` in rounds of at most ``size`` distinct keys; rows with the same key share a round.

    The rounds are fixed in a stored table first, so that later changes to whatever ``requests``
    was derived from don't move any row.  Each round reads its own folder only, which holds few
    files however many rounds there are.
    """
    from deedflow.session import work_path
    if size < 1:
        raise ValueError("a round needs room for at least one request")
    spark, path = requests.sparkSession, work_path(requests.sparkSession, name, unique=True)
    placed = global_positions(requests.select(key).distinct(), [F.col(key)], name="_place")
    number = F.floor((F.col("_place") - 1) / size).cast("int")
    numbered = requests.join(placed.select(key, number.alias("_round")), key)
    numbered.hint("rebalance", "_round").write.partitionBy("_round").parquet(path)
    stored = spark.read.schema(T.StructType([*requests.schema.fields, T.StructField("_round", T.IntegerType())])).parquet(path)
    last = stored.agg(F.max("_round")).first()[0]
    for n in range(0 if last is None else last + 1):
        yield stored.where(F.col("_round") == n).drop("_round")
