"""Near-duplicate vectors by a neighbour graph that is refined through neighbours of neighbours.

The graph starts from chunks of vectors that lie close on random directions.  Each round compares
the neighbours of every node with each other and keeps the nearest, until the lists hold the true
nearest links of a set of query nodes, or no longer change.  Links from the threshold on join
nodes to parts.  A list may be full of links or lack some, so an exact search then compares all
vectors of a label in blocks.  It counts links without writing them out; only those between
different parts are written, once for each two parts, and join these to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.llm.components import components
from deedflow.llm.stored import stored

COSINE = 0.98
NEIGHBOURS = 12
DIRECTIONS = 8
CHUNK = 512
BLOCK = 4096
SLICE = 512
QUERIES = 256
RECALL = 0.99
PASSED_ON = 6


def _unit(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of bytes."""
    x = np.frombuffer(b"".join(column.to_pylist()), dtype="<f8").reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _nodes(vectors: DataFrame, vec_id: str, embedding: str, label: str) -> DataFrame:
    """``node``, ``label``, ``copies``, ``vector`` and ``places`` on random directions; equal vectors of a label are one node."""
    usable = F.col("e").isNotNull() & (F.size("e") > 0) & F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("e", lambda x: x != 0)
    distinct = (vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("e"))
                .where(F.col("label").isNotNull() & usable).groupBy("label", "e").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [np.array(v, dtype="<f8") for v in batch.column(3).to_pylist()]
            x = [v / np.abs(v).max() for v in x]  # keeps the norm in range
            places = [(np.random.default_rng(len(v)).standard_normal((DIRECTIONS, len(v))) @ (v / np.linalg.norm(v))) for v in x]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([v.tobytes() for v in x], pa.binary()), pa.array(places, pa.list_(pa.float64()))],
                                             names=["node", "label", "copies", "vector", "places"])

    kind = distinct.schema["label"].dataType.simpleString()
    # Vectors of different lengths can't be compared, so the length belongs to the label.
    return (distinct.select(F.col("node").cast("long"), "label", "copies", "e").mapInArrow(place, f"node long, label {kind}, copies long, vector binary, places array<double>")
            .withColumn("group", F.struct("label", F.length("vector").alias("bytes"))).drop("label"))


def _start(nodes: DataFrame) -> DataFrame:
    """First neighbours: the nearest among vectors close to each other on some direction."""
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                groups, ids = np.array(part.column(0).to_pylist()), part.column(1).to_numpy()
                for group in np.unique(groups):
                    rows = np.flatnonzero(groups == group)
                    x = _unit(part.column(2).take(pa.array(rows)))
                    near = x @ x.T
                    np.fill_diagonal(near, -2)
                    most = min(NEIGHBOURS, len(rows) - 1)
                    if most:
                        best = np.argpartition(-near, most - 1, axis=1)[:, :most]
                        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[rows], most)), pa.array(ids[rows][best].ravel()), pa.array(np.take_along_axis(near, best, 1).ravel())],
                                                         names=["node", "other", "near"])

    rows = nodes.select("vector", "node", F.xxhash64("group").alias("g"), F.posexplode("places").alias("direction", "place")).withColumn("g", F.xxhash64("g", "direction"))
    dealt = rows.repartitionByRange("g", "place", "node").sortWithinPartitions("g", "place", "node")
    return dealt.select("g", "node", "vector").mapInArrow(nearest, "node long, other long, near double")


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node's nearest neighbours, in both directions of the edges.

    A pair is given to both of its nodes after its repeats are gone; a union of both directions would find all edges twice.
    """
    pairs = edges.groupBy(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).agg(F.max("near").alias("near"))
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))), "near")
    return both.withColumn("n", F.row_number().over(Window.partitionBy("node").orderBy(F.desc("near"), "other"))).where(F.col("n") <= NEIGHBOURS).drop("n")


def _through_neighbours(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges between the neighbours of each node; each neighbour passes on its nearest."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for around in batch.column(0).to_pylist():
                if len(around) < 2:
                    continue
                ids = np.array([a["other"] for a in around])
                x = np.frombuffer(b"".join(a["vector"] for a in around), dtype="<f8").reshape(len(ids), -1)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                near = x @ x.T
                np.fill_diagonal(near, -2)
                most = min(PASSED_ON, len(ids) - 1)
                best = np.argpartition(-near, most - 1, axis=1)[:, :most]
                found.append((np.repeat(ids, most), ids[best].ravel(), np.take_along_axis(near, best, 1).ravel()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "other", "near"])

    around = graph.join(nodes.select(F.col("node").alias("other"), "vector"), "other").groupBy("node").agg(F.collect_list(F.struct("other", "vector")).alias("around"))
    return around.select("around").mapInArrow(join, "node long, other long, near double")


def _true_links(nodes: DataFrame, cosine: float) -> DataFrame:
    """The nearest links of ``QUERIES`` nodes, the first by a hash of their id, from a comparison with all nodes."""
    queries = nodes.orderBy(F.xxhash64("node"), "node").limit(QUERIES).select(F.xxhash64("group").alias("g"), "node", "vector").toArrow()
    asked: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    groups = queries.column(0).to_numpy()
    for group in np.unique(groups):
        rows = pa.array(np.flatnonzero(groups == group))
        asked[int(group)] = queries.column(1).take(rows).to_numpy(), _unit(queries.column(2).take(rows))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for group in np.unique(groups):
                if int(group) in asked:
                    names, x = asked[int(group)]
                    rows = np.flatnonzero(groups == group)
                    near = x @ _unit(batch.column(2).take(pa.array(rows))).T
                    q, k = np.nonzero((near >= cosine) & (names[:, None] != ids[rows]))
                    yield pa.RecordBatch.from_arrays([pa.array(names[q]), pa.array(ids[rows][k]), pa.array(near[q, k])], names=["node", "other", "near"])

    found = nodes.select(F.xxhash64("group").alias("g"), "node", "vector").mapInArrow(compare, "node long, other long, near double")
    nearest = Window.partitionBy("node").orderBy(F.desc("near"), "other")
    return found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= NEIGHBOURS).groupBy("node").agg(F.min("near").alias("least"), F.count(F.lit(1)).alias("links"))


def _recall(graph: DataFrame, truth: DataFrame) -> float:
    """The share of the true nearest links that the lists hold; of equally near ones any counts."""
    held = graph.join(F.broadcast(truth), "node").where(F.col("near") >= F.col("least") - 1e-12).groupBy("node").agg(F.count(F.lit(1)).alias("held"))
    shares = truth.join(held, "node", "left").agg(F.sum(F.least("links", F.coalesce("held", F.lit(0)))), F.sum("links")).first()
    return shares[0] / shares[1] if shares[1] else 1.0


def _search(placed: DataFrame, cosine: float) -> DataFrame:
    """Every link of ``placed``, added up: rows with ``node`` and ``n``, its links in two blocks, and rows with two parts (``a``, ``b``) that a link joins."""
    placed = placed.withColumn("g", F.struct("group"))
    sizes = placed.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    block, other = F.col("block"), F.col("other")
    dealt = (placed.join(sizes, "g").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("g", F.least(block, other).alias("i"), F.greatest(block, other).alias("j"), "block", "node", "copies", "part", "vector"))

    def compare(rows: pa.Table) -> pa.Table:
        i, j, block = (rows.column(c).to_numpy() for c in ("i", "j", "block"))
        ids, copies, parts = (rows.column(c).to_numpy() for c in ("node", "copies", "part"))
        x, one, two = _unit(rows.column("vector")), np.flatnonzero(block == i), np.flatnonzero(block == j)
        links, joined = np.zeros(len(ids), dtype=np.int64), [np.empty((0, 2), dtype=np.int64)]
        for at in range(0, len(one), SLICE):
            some = one[at : at + SLICE]
            near = x[some] @ x[two].T >= cosine
            links[some] += near @ copies[two]
            if i[0] != j[0]:
                links[two] += copies[some] @ near
            a, b = np.nonzero(near & (parts[some][:, None] != parts[two]))
            joined.append(np.unique(np.stack([parts[some][a], parts[two][b]], axis=1), axis=0))
        pairs = np.unique(np.concatenate(joined), axis=0)
        some = np.flatnonzero(links)
        return pa.table({"node": pa.concat_arrays([pa.array(ids[some]), pa.nulls(len(pairs), pa.int64())]), "n": pa.concat_arrays([pa.array(links[some]), pa.nulls(len(pairs), pa.int64())]),
                         "a": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(pairs[:, 0])]), "b": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(pairs[:, 1])])})

    return dealt.groupBy("g", "i", "j").applyInArrow(compare, "node long, n long, a long, b long")


def link_vectors(vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine is at least ``cosine``.  Null,
    empty and zero vectors, those with null or non-finite components and those without a label link
    with nothing.  ``component_id`` is the smallest id that links reach.  Rows that repeat a vector
    link with each other.  Ids must be integers; other columns are not returned.
    """
    nodes = stored(_nodes(vectors, vec_id, embedding, label), "vectors")
    graph, truth, before = stored(_nearest(_start(nodes)), "neighbours"), stored(_true_links(nodes, cosine), "query-links"), None
    while _recall(graph, truth) < RECALL:
        now = tuple(graph.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())
        if now == before:
            break
        before, graph = now, stored(_nearest(graph.union(_through_neighbours(graph, nodes))), "neighbours")
    joined = components(graph.where(F.col("near") >= cosine), "node", "other")
    placed = stored(nodes.join(joined, "node", "left").select("node", "group", "copies", "vector", F.coalesce("component", "node").alias("part")), "vector-parts")
    found = stored(_search(placed, cosine), "vector-links")
    merged = components(found.where("a is not null"), "a", "b").select(F.col("node").alias("part"), "component")
    links = found.where("node is not null").groupBy("node").agg((F.sum("n") - 1).alias("n_links"))
    counts = placed.select("node", "part").join(merged, "part", "left").join(links, "node").select("node", F.coalesce("component", "part").alias("part"), "n_links")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("l"), F.col(embedding).cast("array<double>").alias("e"))
    of_copies = (rows.join(nodes.where("copies > 1").select(F.col("node").alias("id")), "id", "left_semi").select(F.col("l"), F.col("e"), F.col("id").alias("node")).dropDuplicates(["l", "e"]))
    several = rows.join(of_copies, ["l", "e"]).select("id", "node")
    each = stored(nodes.where("copies = 1").select(F.col("node").alias("id"), "node").union(several).join(counts, "node").select("id", "n_links", "part"), "vector-groups")
    rest = rows.select("id").join(each.select("id"), "id", "left_anti").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("part"))
    return each.union(rest).select(F.col("id").alias(vec_id), "n_links", F.col("part").alias("component_id"), F.col("id").eqNullSafe(F.col("part")).alias("kept"))
