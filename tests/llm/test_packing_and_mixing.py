"""Very long gaps in packed texts, and the mix against plain calculations, on made-up rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from deedflow.llm import mixing, packing


@pytest.mark.parametrize("gap", [" " * 1_000_000, "\n" * 1_000_000, " \n\t " * 5_000, " " * 10_000 + "\n"])
def test_very_long_gaps_are_encoded_like_any_other(gap):
    folder = os.environ["TOKENIZER_DIR"]
    encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        encoder = packing.Encoder(ranks.read())
    for text in (f"one{gap}two", f"{gap}two  three", f"one{gap}", gap, f"a{gap}1{gap}?"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encode(text, add_special_tokens=False).ids


def _plain_targets(sizes: dict, most: int) -> dict:
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, left, free = {}, sum(sizes.values()), set(sizes)
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > most * sizes[s]}
        if not full:
            return target | share
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_targets_and_blocks_equal_a_plain_calculation(spark):
    rows = [(i, "w " * (1 + i % 50), ["a", "b", "c", "d", None][i % 5] if i > 20 else "rare") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes: dict = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    source = {i: s for i, _, s in rows}
    taken = mixing.words_taken(docs, block_words=8).collect()
    want = _plain_targets(sizes, 3)
    assert all(r["target"] == pytest.approx(want[source[r["doc_id"]]]) for r in taken)
    assert all((r["shards"] > 0) == (r["taken"] > 0) and r["shards"] <= r["taken"] for r in taken)

    targets = mixing.source_targets(docs.select("source", mixing.word_count("text").alias("size")))
    drawn = mixing.draw_blocks(targets, 8).collect()
    for row in targets.collect():
        mine = [d for d in drawn if d["source_no"] == row["source_no"]]
        blocks = -(-row["source_size"] // 8)
        times = Counter(d["block"] for d in mine)
        # Every turn but the last takes each block once.
        assert sorted(d["slot"] for d in mine) == list(range(len(mine)))
        assert len(mine) == min(round(row["target"] * blocks / row["source_size"]), 3 * blocks)
        assert all(times[b] in (len(mine) // blocks, -(-len(mine) // blocks)) for b in range(blocks)) and set(times) <= set(range(blocks))
        first = [d["block"] for d in sorted(mine, key=lambda d: d["slot"])][:blocks]
        assert blocks < 20 or Counter(b - a for a, b in zip(first, first[1:])).most_common(1)[0][1] < len(first) / 4
