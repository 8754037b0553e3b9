"""Contiguous shards of nearly equal size (minimax partition).

Documents are put in a fixed order of units; equal texts always share a unit, so they land in
one shard.  The unit is a hash range of the text, which bounds the number of sizes to
``UNITS`` however large the corpus is.  The smallest capacity for which a greedy pass needs no
more than the wanted number of shards is found by binary search, and the units are cut there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.running import running_total

UNITS = 1 << 18


def _furthest(ends: np.ndarray, start: int, capacity: int) -> int:
    """The last cut that keeps the units from ``start`` on within ``capacity``."""
    return int(np.searchsorted(ends, ends[start] + capacity, side="right")) - 1


def minimax_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least possible size of the largest shard when ``sizes`` are cut into runs in their order."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        capacity, at = (low + high) // 2, 0
        for _ in range(shards):
            at = _furthest(ends, at, capacity)
        low, high = (low, capacity) if at == len(sizes) else (capacity + 1, high)
    return low


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """``shards - 1`` positions at which to cut ``sizes`` so that no run exceeds the minimax capacity.

    Among the cuts that allow this, each takes the one nearest to an even share, so that the last
    shard isn't left with a remainder.
    """
    capacity = minimax_capacity(sizes, shards)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, side="left")))
    cuts, at = [], 0
    for k, least in zip(range(1, shards), reversed(earliest[1:])):
        even = int(np.searchsorted(ends, ends[-1] * k / shards))
        even -= even > 0 and ends[-1] * k / shards - ends[even - 1] < ends[even] - ends[-1] * k / shards
        at = min(max(even, least, at), _furthest(ends, at, capacity))
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty and goes with the
    empty ones.  ``slot`` numbers a shard's documents from 0 without gaps.  Other columns are
    not returned.  With fewer distinct texts than shards, some shards stay empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
                       F.pmod(F.xxhash64(body), F.lit(UNITS)).cast("int").alias("__unit"))
    found = rows.groupBy("__unit").agg(F.sum("size").alias("bytes")).toPandas()
    sizes = np.zeros(UNITS, dtype=np.int64)
    sizes[found["__unit"].to_numpy(dtype=np.int64)] = found["bytes"].to_numpy(dtype=np.int64)
    shard = sum((F.col("__unit") >= cut).cast("int") for cut in cut_points(sizes, shards)) if shards > 1 else F.lit(0)
    placed = rows.select(doc_id, "size", "text_crc32", shard.alias("shard"))
    return running_total(placed, "shard", [doc_id, "size", "text_crc32"], F.lit(1).cast("long"), "slot")
