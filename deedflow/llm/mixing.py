"""Mixing sources to target weights by drawing fixed-length blocks.

A source's documents form one stream of words, cut into blocks of ``BLOCK_WORDS``.  Its target
is turned into a number of slots; each slot belongs to a pseudorandom output shard, so a shard's
source counts are a multinomial draw whose totals meet the targets.  A source's slots map to
its blocks through a pseudorandom permutation of the block numbers, one for each time the source is
gone through: a block's slot is its place in the order of a hash seeded by source and turn.  Blocks
are joined by number.  All draws come from hashes, so a rerun or a recomputed task gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.llm.running import running_total
from deedflow.llm.stored import stored

BLOCK_WORDS = 64
MOST_REPEATS = 3
# At most 64, as a document's shards are kept as the bits of one number.
OUTPUT_SHARDS = 64
BLOCKS_PER_ROW = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source of ``sizes`` (``source``, ``size``): ``source_no``, ``source_size``, ``weight`` and ``target``.

    Sources in code point order, null last, weigh 1, 2, 3 and again 1, 2, 3.  Targets share all
    words by weight; none exceeds ``most_repeats`` times its source, and what it can't take goes
    to the others by weight.  That fills every source to one level per unit of weight, found from
    running sums over the sources ordered by the level at which they are full.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fuller = Window.orderBy("full_at", "source_no")
    before, after = fuller.rowsBetween(Window.unboundedPreceding, -1), fuller.rowsBetween(0, Window.unboundedFollowing)
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
              .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
              .withColumn("most", F.col("source_size") * most_repeats)
              .withColumn("full_at", F.col("most") / F.col("weight")))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
                               / F.sum("weight").over(after))
    # The level holds from the first source on that isn't full at it.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(everything)["level"]
    return levels.select("source", "source_no", "source_size", "weight",
                         F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, most_repeats: int = MOST_REPEATS,
                shards: int = OUTPUT_SHARDS) -> DataFrame:
    """One row per slot of the mix: ``source_no``, ``slot``, ``shard`` and the ``block`` to put there."""
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.least(F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"), F.col("blocks") * most_repeats)
    pages = (targets.where("source_size > 0").withColumn("blocks", blocks).withColumn("slots", slots).where("slots > 0")
             .select("source_no", "blocks", "slots", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / F.col("blocks")))).alias("turn"))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("blocks") - 1) / BLOCKS_PER_ROW))).alias("page"))
             .repartition("source_no", "turn", "page"))
    first = F.col("page") * BLOCKS_PER_ROW
    numbered = pages.select("source_no", "turn", "blocks", "slots", (F.col("source_no") * most_repeats + F.col("turn")).alias("draw"),
                            F.explode(F.sequence(first, F.least(first + BLOCKS_PER_ROW, F.col("blocks")) - 1)).alias("block"))
    permuted = running_total(numbered.withColumn("luck", F.xxhash64("draw", "block")), "draw", ["luck", "block"], F.lit(1).cast("long"), "place")
    return (permuted.select("source_no", (F.col("turn") * F.col("blocks") + F.col("place")).alias("slot"), "slots", "block").where("slot < slots")
            .select("source_no", "slot", F.pmod(F.xxhash64(F.lit("shard"), "source_no", "slot"), F.lit(shards)).alias("shard"), "block"))


def words_taken(docs: DataFrame, *carry: Column, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                block_words: int = BLOCK_WORDS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``shards`` and the ``carry`` columns.

    ``size`` counts words (null text: 0) and ``taken`` the words that the mix takes from the
    document, repeats counted; at most ``most_repeats`` times its size.  ``shards`` counts the output
    shards that these words go to.  Null is a source of its own.  Repeated rows count each.  Other columns are not returned.
    """
    # Stored, as several steps need the sizes and counting words is most of the work.
    rows = stored(docs.select(F.col(doc_id).alias("__id"), F.col(source).alias("source"), word_count(text).alias("size"), F.struct(F.lit(0), *carry).alias("__carry")), "document-sizes")
    targets = source_targets(rows)
    known = rows.join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).drop("source", "__source")
    placed = running_total(known.where("size > 0"), "source_no", ["__id", "size", "__carry"], F.col("size"), "start")
    in_shard = F.expr("shiftleft(1L, cast(shard as int))")
    times = draw_blocks(targets, block_words, most_repeats).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("count"), F.bit_or(in_shard).alias("shards"))
    last = F.col("start") + F.col("size")
    pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((last - 1) / block_words))))
    overlap = F.least(last, (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)
    kept = ["__id", "size", "source_size", "target", "__carry"]
    taken = (pieces.join(times.hint("merge"), ["source_no", "block"], "left").groupBy("source_no", "start", *kept)
             .agg(F.sum(overlap * F.coalesce("count", F.lit(0))).alias("taken"), F.coalesce(F.bit_count(F.bit_or("shards")), F.lit(0)).alias("shards")))
    both = taken.select(*kept, "taken", "shards").unionByName(known.where("size = 0").select(*kept, F.lit(0).cast("long").alias("taken"), F.lit(0).alias("shards")))
    names = both.schema["__carry"].dataType.names[1:]
    return both.select(F.col("__id").alias(doc_id), "size", "source_size", "target", "taken", "shards", *[F.col("__carry")[n].alias(n) for n in names])


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix as whole documents with the columns of ``docs``.

    A document appears as often as the mix takes its words; a fraction is rounded up or down by a
    hash of the row, so that sources keep their shares.  Rows that repeat appear equally often.
    Documents without words don't appear.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    key = F.xxhash64(row).alias("__key")
    # The mix is worked out on hashes of the rows; texts are shuffled only once, to meet their number of copies.
    taken = words_taken(docs, key, doc_id=doc_id, text=text, source=source).where("size > 0")
    chance = F.pmod(F.hash("__key"), F.lit(1 << 20)) / float(1 << 20)
    copies = (taken.groupBy("__key").agg((F.sum("taken") / F.sum("size")).alias("share"))
              .select("__key", F.floor(F.col("share") + chance).cast("int").alias("__copies")).where("__copies > 0"))
    return (docs.select(row.alias("__row"), key).join(copies.hint("merge"), "__key")
            .select(F.explode(F.array_repeat("__row", F.col("__copies"))).alias("__row")).select("__row.*"))
