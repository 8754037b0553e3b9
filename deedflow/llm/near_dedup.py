"""Near duplicates by MinHash with sequential Bayesian verification.

A document is the set of its distinct word shingles.  Documents with equal sets become one node.
Nodes that agree on a whole band of their MinHash signature share a bucket.  Candidate pairs are
compared signature batch by signature batch and given up as soon as the posterior probability of
the wanted similarity falls under ``MISS``; survivors are confirmed on their full sets.

Members of a bucket are first compared with its most central node only.  Those that end up in
another component than that node are then compared with the rest of the bucket, block by block inside
tasks that emit links alone.  So no two components in a bucket stay uncompared, and no pairs within
a component are compared needlessly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.components import components
from deedflow.llm.keyfilter import in_bitmap, key_bitmap, without_keys
from deedflow.llm.stored import stored

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_ROWS = 25, 5
BATCH = 25
BLOCK = 256
MISS = 1e-4
_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1, 2**32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The text's set of shingles as ascending 64-bit hashes.

    Words are separated by ASCII white space and compared with A-Z in lower case.  A text with
    fewer words is one shingle; one without words has none.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), dtype=np.uint64, count=len(parts))
    size = min(words, len(parts))
    total = np.full(len(parts) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = _mixed(total + hashes[k : len(parts) - size + 1 + k])
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of the permutations over the shingles."""
    least = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(low), 2048):
        part = low[start : start + 2048]
        np.minimum(least, (part[:, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.astype(np.uint64).reshape(BANDS, BAND_ROWS).T:
        total = _mixed(total + row)
    return total.view(np.int64)


@lru_cache
def least_matches(percent: int, miss: float = MISS) -> np.ndarray:
    """After each batch, the fewest matching signature bytes with which a pair stays a candidate.

    With a flat prior on the similarity s, a byte matches with probability s + (1 - s) / 256.
    """
    s = (np.arange(2000) + 0.5) / 2000
    match = np.log(s + (1 - s) / 256), np.log1p(-(s + (1 - s) / 256))
    fewest = []
    for seen in range(BATCH, len(_FACTORS) + 1, BATCH):
        m = np.arange(seen + 1)[:, None]
        weight = np.exp((w := m * match[0] + (seen - m) * match[1]) - w.max(axis=1, keepdims=True))
        fewest.append(int(np.argmax(weight[:, s >= percent / 100].sum(axis=1) / weight.sum(axis=1) >= miss)))
    return np.array(fewest)


def _sketches(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the set, ``bands`` and one byte of each signature value."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body in batch.column(1):
                shingles = shingle_hashes(body.as_py(), words)
                least = signature(shingles)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(least), (least & np.uint32(255)).astype(np.uint8).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
                                              pa.array([r[2] for r in rows], pa.list_(pa.int64())), pa.array([r[3] for r in rows], pa.binary())],
                                             names=["id", "n_shingles", "digest", "bands", "codes"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(sketch, "id long, n_shingles long, digest binary, bands array<long>, codes binary")


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that survive the sequential comparison of their signatures."""
    fewest = least_matches(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1) for k in (2, 3))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for k, least in enumerate(fewest):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches = matches + (one[alive, part] == other[alive, part]).sum(axis=1)
                alive, matches = alive[matches >= least], matches[matches >= least]
            yield batch.take(pa.array(alive)).select(["a", "b"])

    codes = nodes.select("node", "codes", "n_shingles")
    # A pair whose set sizes differ too much can't be similar enough.
    sized = (pairs.join(codes.toDF("a", "codes_a", "n_a"), "a").join(codes.toDF("b", "codes_b", "n_b"), "b")
             .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent))
    return sized.select("a", "b", "codes_a", "codes_b").mapInArrow(compare, "a long, b long")


def _sets(ids: DataFrame, docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """``id`` and its full ``shingles`` for the documents in ``ids``."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([shingle_hashes(t.as_py(), words).tobytes() for t in part.column(1)], pa.binary())], names=["id", "shingles"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    needed = in_bitmap(rows, key_bitmap(ids, "id"), "hit", "id").where("hit").select("id", "text").mapInArrow(shingles, "id long, shingles binary")
    return stored(needed.join(ids, "id", "left_semi").groupBy("id").agg(F.max("shingles").alias("shingles")), "shingle-sets")


def _similar(one: bytes, other: bytes, percent: int) -> bool:
    x, y = np.frombuffer(one, dtype=np.uint64), np.frombuffer(other, dtype=np.uint64)
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [_similar(x.as_py(), y.as_py(), percent) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.filter(pa.array(good, pa.bool_())).select(["a", "b"])

    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").select("a", "b", "set_a", "set_b")
    return both.mapInArrow(compare, "a long, b long")


def _across_parts(parted: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that are in different components, one of them not in the main one."""
    fewest = least_matches(percent)

    def columns(block: pa.StructScalar) -> tuple:
        rows = block.values
        codes = np.frombuffer(b"".join(rows.field("codes").to_pylist()), dtype=np.uint8).reshape(len(rows), -1)
        bands = np.array(rows.field("bands").to_pylist())
        return *(rows.field(c).to_numpy() for c in ("node", "part", "main")), codes, bands, rows.field("shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                bucket = batch.column(0)[k].as_py()
                (ids, part, main, codes, bands, sets_), (ids2, part2, main2, codes2, bands2, sets2) = columns(batch.column(1)[k]), columns(batch.column(2)[k])
                alive = (part[:, None] != part2) & ((part != main)[:, None] | (part2 != main2)) & (ids[:, None] != ids2)
                x, y = np.nonzero(alive)
                matches = np.zeros(len(x), dtype=np.int64)
                for n, least in enumerate(fewest):
                    cut = slice(n * BATCH, (n + 1) * BATCH)
                    matches = matches + (codes[x, cut] == codes2[y, cut]).sum(axis=1)
                    x, y, matches = x[matches >= least], y[matches >= least], matches[matches >= least]
                # A pair is left to the first bucket that it shares; the likeliest pairs come first.
                shared = bands[x] == bands2[y]
                here = bands[x, shared.argmax(axis=1)] == bucket if len(x) else np.empty(0, dtype=bool)
                x, y, matches = x[here], y[here], matches[here]
                found: dict[tuple[int, int], tuple[int, int]] = {}
                for i, j in zip(*(c[np.argsort(-matches, kind="stable")] for c in (x, y))):
                    key = (int(part[i]), int(part2[j]))
                    if key not in found and _similar(sets_[int(i)].as_py(), sets2[int(j)].as_py(), percent):
                        found[key] = int(ids[i]), int(ids2[j])
                yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found.values()], pa.int64()) for c in (0, 1)], names=["a", "b"])

    sizes = parted.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    blocks = (parted.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .join(nodes.select("node", "codes", "bands"), "node").join(sets.withColumnRenamed("id", "node"), "node")
              .groupBy("bucket", "block").agg(F.collect_list(F.struct("node", "part", "main", "codes", "bands", "shingles")).alias("rows")))
    pairs = blocks.join(blocks.select("bucket", F.col("block").alias("other_block"), F.col("rows").alias("others")), "bucket").where("block <= other_block")
    return pairs.select("bucket", "rows", "others").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when 100 times the common shingles are at least ``percent`` times the
    union; ``component_id`` is the smallest id that links reach.  Null, empty and blank texts have
    no shingles and link with nothing.  Ids must be integers and belong to one text each; of texts
    under one id the one with the larger set of hashes is compared.  Other columns are not returned.
    """
    sketches = stored(_sketches(docs, doc_id, text, words), "sketches")
    nodes = stored(sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("codes").alias("codes")), "nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = stored(members.join(members.groupBy("bucket").count().where("count > 1"), "bucket"), "buckets")
    central = shared.groupBy("node").agg(F.sum("count").alias("central"))
    leads = shared.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("central", "node")).alias("lead"))
    led = stored(shared.drop("count").join(leads, "bucket"), "buckets")
    pairs = led.select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).where("a < b").distinct()
    likely = stored(_plausible(pairs, nodes, percent), "likely-pairs")
    sets = _sets(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), docs, doc_id, text, words)
    links = stored(_confirmed(likely, sets, percent), "similar-pairs")
    joined = components(links, "a", "b")
    of = lambda name: joined.toDF(name, f"{name}_part")
    parted = stored(led.join(of("node"), "node", "left").join(of("lead"), "lead", "left")
                    .select("bucket", "node", F.coalesce("node_part", "node").alias("part"), F.coalesce("lead_part", "lead").alias("main")), "bucket-parts")
    # In a bucket of two, the one pair has been compared.
    split = parted.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("part") != F.col("main")).alias("apart")).where("n > 2 and apart > 0")
    open_ = stored(parted.join(split.select("bucket"), "bucket", "left_semi"), "open-buckets")
    if not open_.isEmpty():
        sets = _sets(open_.select(F.col("node").alias("id")).distinct(), docs, doc_id, text, words)
        more = stored(_across_parts(open_, nodes, sets, percent), "similar-pairs")
        joined = components(links.union(more), "a", "b")
    places = nodes.select("digest", "node").join(joined, "node", "left").select(F.sha1("digest").alias("key"), F.coalesce("component", "node").alias("part"))
    with_words = sketches.where("n_shingles > 0").withColumn("key", F.sha1("digest")).join(places, "key").select("id", "n_shingles", "part")
    return (with_words.union(sketches.where("n_shingles = 0").select("id", "n_shingles", "id"))
            .select(F.col("id").alias(doc_id), "n_shingles", F.col("part").alias("component_id"), F.col("id").eqNullSafe(F.col("part")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without those that link to a document with a smaller id; all columns stay."""
    marked = stored(near_duplicates(docs, doc_id, text, words, percent).where("not kept").select(doc_id), "near-duplicates")
    return without_keys(docs, marked, doc_id)
