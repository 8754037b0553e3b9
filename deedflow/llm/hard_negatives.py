"""Hard negatives for contrastive training, from exact integer scores between anchors and all rows.

Vectors are scaled to integers.  Their inner products come from matrix products modulo several
small primes: residues are so small that single precision is exact, and Chinese remaindering puts
the signed score together.  Anchors and rows meet in blocks of bounded size, each a task of its
own.  Only the best few of each block leave it, so no anchor's rows are ever gathered.

The work grows with anchors times rows, and every row is shuffled once for each ``block`` anchors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.llm.stored import stored

PRIMES = (251, 241, 239, 233, 229, 227, 223)
# A product of two residues is at most 125 squared, so sums over so many stay below 2^24.
EXACT_TERMS = 1024
# Scores times a row's place within its block must fit into 64 bits.
LARGEST_SCORE = 1 << 48
CHUNK = 256
_NONE = np.iinfo(np.int64).min


def usable_vectors(rows: DataFrame, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``id``, ``label`` and ``vector`` with components floor(scale * x), without rows that have a null or non-finite part.

    Of rows with the same id, the one with the least label and vector stays.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(vec_id).alias("id"), F.struct(F.col(label).alias("label"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector"))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of one matrix, shorter ones filled up with zeros."""
    flat = vectors.combine_chunks()
    sizes = flat.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    whole = np.zeros((len(sizes), width), np.int64)
    whole[np.arange(width) < sizes[:, None]] = flat.flatten().to_numpy(zero_copy_only=False)
    return whole


def exact_scores(a: np.ndarray, b: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """All inner products between the rows of two integer matrices, if they are below half the product of ``primes``."""
    score, product = np.zeros((len(a), len(b)), np.int64), 1
    for prime in primes:
        left, right = [((m + prime // 2) % prime - prime // 2).astype(np.float32) for m in (a, b)]
        residue = np.zeros_like(score)
        for start in range(0, a.shape[1], EXACT_TERMS):
            residue += (left[:, start:start + EXACT_TERMS] @ right[:, start:start + EXACT_TERMS].T).astype(np.int64)
        # The next digit of the score in the mixed base of the primes.
        score += (residue - score) % prime * pow(product, -1, prime) % prime * product
        product *= prime
    return np.where(score > product // 2, score - product, score)


def best_columns(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` highest allowed scores of each row; of equal scores, the first columns."""
    columns = scores.shape[1]
    ranked = np.where(allowed, scores * columns + np.arange(columns - 1, -1, -1), _NONE)
    if n < columns:
        top = np.argpartition(ranked, columns - n, axis=1)[:, columns - n:]
    else:
        top = np.broadcast_to(np.arange(columns), ranked.shape)
    row, place = np.nonzero(np.take_along_axis(ranked, top, 1) != _NONE)
    return row, top[row, place]


def _in_blocks(anchors: DataFrame, rows: DataFrame, parts: tuple[int, int], search, schema: str) -> DataFrame:
    """``search(anchors, rows)`` for each pair of blocks; ``parts`` counts the blocks of both sides."""
    def dealt(side: DataFrame, own: int, other: int) -> DataFrame:
        return side.withColumns({f"part_{own}": F.pmod(F.xxhash64("id"), F.lit(parts[own])).cast("int"), f"part_{other}": F.explode(F.sequence(F.lit(0), F.lit(parts[other] - 1)))})

    keys = ["part_0", "part_1"]
    return dealt(anchors, 0, 1).groupBy(*keys).cogroup(dealt(rows, 1, 0).groupBy(*keys)).applyInArrow(search, schema)


def _first(rows: DataFrame, keys: list[str], score: str, tie: str, n: int) -> DataFrame:
    """The ``n`` rows with the highest score of each key and their ``rank``; blocks drop the others before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))).where(F.col("rank") <= n)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
                        vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", block: int = 8192) -> DataFrame:
    """The hardest negatives of each anchor and positive, by rank.

    An anchor's positives are its ``positives`` best other rows of the same label.  Its negatives for a
    positive are the best rows of other labels that score from ``low`` to ``high`` percent of the positive.
    Of equal scores the smaller id comes first.  A score is the inner product of the vectors, scaled by
    ``scale`` and rounded down.

    Rows with a null id or label, or a null or non-finite vector or component, take no part, and rows that
    repeat an id count once.  Vectors of different lengths are compared as if zeros followed the shorter one.
    An anchor without positives, or a positive without negatives, gives no row, as does an empty table.
    Fails if components are so large that scores could pass 2^48.
    """
    named = [vec_id, vector, label]
    flagged = rows.select(F.col(vec_id).alias("id"), is_anchor.alias("anchor")).where("anchor and id is not null").select("id").distinct()
    usable = stored(usable_vectors(rows.select(*named), scale, *named), "vectors")
    anchors = stored(usable.join(flagged, "id", "left_semi"), "anchors")
    size = usable.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width"),
                      F.coalesce(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))), F.lit(0)).alias("largest")).first()
    width, bound = size["width"], size["width"] * size["largest"] ** 2
    if bound > LARGEST_SCORE:
        raise ValueError(f"components up to {size['largest'] / scale} are too large for exact scores")
    used, product = [], 1
    for prime in PRIMES:
        if product <= 2 * bound:
            used.append(prime)
            product *= prime
    primes, parts = tuple(used), (anchors.count() // block + 1, size["rows"] // block + 1)

    def compared(left: pa.Table, right: pa.Table):
        """Chunks of anchors with their scores against all rows of the block, which come in the order of their ids."""
        right = right.sort_by("id")
        ids, labels, vectors = right["id"].to_numpy(), right["label"].to_numpy(), matrix(right["vector"], width)
        for start in range(0, left.num_rows if len(ids) else 0, CHUNK):
            some = left.slice(start, CHUNK)
            yield some, exact_scores(matrix(some["vector"], width), vectors, primes), some["label"].to_numpy()[:, None] == labels, ids

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        for some, scores, same, ids in compared(left, right):
            anchor = some["id"].to_numpy()
            row, column = best_columns(scores, same & (anchor[:, None] != ids), positives)
            found.append((anchor[row], ids[column], scores[row, column]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        for some, scores, same, ids in compared(left, right):
            anchor, pairs = some["id"].to_numpy(), some["positives"].to_pylist()
            for k in range(positives):
                has = np.array([i for i, p in enumerate(pairs) if k < len(p)], np.int64)
                if not len(has):
                    continue
                to, positive = np.array([[pairs[i][k]["positive_score"], pairs[i][k]["positive_id"]] for i in has], np.int64).T
                mine = scores[has]
                row, column = best_columns(mine, ~same[has] & (100 * mine >= low * to[:, None]) & (100 * mine <= high * to[:, None]), negatives)
                found.append((anchor[has[row]], positive[row], ids[column], to[row], mine[row, column]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), map(np.concatenate, zip(*found)))))

    near = _first(_in_blocks(anchors, usable, parts, find_positives, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive_score", "positive_id", positives)
    windows = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    ready = stored(anchors.join(windows.withColumnRenamed("anchor_id", "id"), "id"), "positives")
    far = _in_blocks(ready, usable, parts, find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
