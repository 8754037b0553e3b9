"""Corpus operators on small made-up documents, compared with plain versions of the same rules."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deedflow.llm import exact_dedup, language, likelihood, mixing, near_dedup, neighbours, packing, sharding, toxicity, wrappers
from deedflow.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


@pytest.fixture(scope="module")
def spark():
    return (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false").getOrCreate())


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with nulls, blanks, copies, near copies, a very long one and a clashing column name."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6)))
    texts = [" ".join(word() for _ in range(r.randint(1, 80))) for _ in range(40)]
    long = [word() for _ in range(60)]
    near = [" ".join(long[:k] + ["zz"] + long[k + 1:]) for k in (3, 30, 59)]
    texts += texts[:5] + near + [" ".join(long), None, "", " \n\t ", "x " * 5000, "Two  spaces   and\nlines", "é ß 漢字"]
    return [(i, t, "xy"[i % 2] if i % 7 else None, ["a", "b", None][i % 3], "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, none, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(docs).collect()} == want
    one = exact_dedup.drop_copies(docs.union(docs))
    assert one.columns == docs.columns and sorted(r.doc_id for r in one.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.mark_copies(none).count() == 0


def test_minimax_cuts():
    r = np.random.default_rng(1)
    for _ in range(50):
        sizes, shards = r.integers(0, 30, r.integers(1, 12)), int(r.integers(1, 5))
        best = {(0, 0): 0}  # (shards used, units placed) -> least largest shard
        for k in range(shards):
            for end in range(len(sizes) + 1):
                best[k + 1, end] = min(max(best.get((k, at), 10**9), int(sizes[at:end].sum())) for at in range(end + 1))
        cuts = [0, *sharding.cut_points(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts)
        assert max(int(sizes[a:b].sum()) for a, b in zip(cuts, cuts[1:])) == best[shards, len(sizes)] == sharding.minimax_capacity(sizes, shards)


def test_shards(docs, none, rows):
    placed = sharding.assign_shards(docs, 4).toPandas()
    assert sorted(placed.doc_id) == [r[0] for r in rows]
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    where, text = dict(zip(placed.doc_id, placed.shard)), {r[0]: r[1] or "" for r in rows}
    assert all(where[i] == where[j] for i in text for j in text if text[i] == text[j])
    assert sharding.assign_shards(none, 4).count() == 0


def test_packing_round_trip(docs, none, rows):
    folder = os.environ["TOKENIZER_DIR"]
    encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode
    ids = {r[0]: [*encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(docs, ranks, window=64).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() == len(ids[doc]) == own.doc_tokens.iloc[0]
        assert own.ids_crc32.tolist() == [packing.zlib.crc32(np.array(ids[doc][s : s + n], "<u4").tobytes()) for s, n in zip(own.start, own.length)]
    windows = pieces.sort_values("offset").groupby("sequence_id")
    assert all(w.offset.tolist() == [0, *w.length.cumsum().tolist()[:-1]] and w.length.sum() <= 64 for _, w in windows)
    assert sum(w.length.sum() < 64 for _, w in windows) <= docs.rdd.getNumPartitions()
    assert packing.pack_documents(none, ranks).count() == 0


def test_mix_meets_targets(docs, none):
    taken = mixing.words_taken(docs, block_words=4).toPandas()
    assert (taken.taken <= 3 * taken["size"]).all() and len(taken) == docs.count()
    for target, source in taken.groupby("target"):
        assert abs(source.taken.sum() - target) <= 8
    assert taken.drop_duplicates("target").target.sum() == pytest.approx(taken["size"].sum())
    mixed = mixing.mix_documents(docs.union(docs))
    assert mixed.columns == docs.columns
    copies = Counter(tuple(r) for r in mixed.collect())
    assert copies.keys() <= {tuple(r) for r in docs.collect()}
    assert all(n % 2 == 0 and n <= 6 for n in copies.values())  # each row is there twice and comes up to three times
    assert mixing.words_taken(none).count() == 0


def test_near_duplicates_match_brute_force(docs, none, rows):
    sets = {r[0]: set(near_dedup.shingle_hashes(r[1], 4).tolist()) for r in rows}
    part = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    part[i] = part[j] = min(part[i], part[j])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, words=4).collect()}
    assert found == {i: (len(sets[i]), part[i], part[i] == i) for i in sets}
    assert max(Counter(part.values()).values()) >= 4
    assert near_dedup.near_duplicates(none).count() == 0


def test_language(spark, none):
    english, german = "the cat and the dog with this thing ", "der hund und die katze mit dem ding "
    known = spark.createDataFrame([(0, english * 5, "en"), (1, german * 5, "de"), (2, None, "en"), (3, "12 ...", None), (4, "the thing and", None), (5, "", "de")], "doc_id long, text string, lang string")
    profiles = language.language_profiles(known)
    assert {r.doc_id: r.lang_pred for r in language.identify(known, profiles).collect()} == {0: "en", 1: "de", 2: "und", 3: "und", 4: "en", 5: "und"}
    assert sorted(r.doc_id for r in language.drop_unidentified(known, profiles).collect()) == [0, 1, 4]
    assert language.identify(none, language.language_profiles(none)).count() == 0


def test_lattice_adds_up_all_segmentations():
    pieces = {b" a": 0.1, b" ": 0.2, b"a": 0.3, b"b": 0.1, b"ab": 0.2}
    total = 0.1 * 0.1 + 0.2 * 0.3 * 0.1 + 0.2 * 0.2  # " a|b", " |a|b", " |ab"
    assert likelihood.Lattice(pieces, 0.1).log10(b"ab") == pytest.approx(np.log10(total * 0.1))
    assert likelihood.Lattice(pieces, 0.1).log10(b"a" * 5000) < -1000


def test_likelihood_counts(docs, none, rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    learn = docs.doc_id % 3 != 0
    counts = Counter(w for r in rows if r[0] % 3 for w in likelihood.words_of(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    for r in likelihood.score_documents(docs, learn, ranks).collect():
        words = likelihood.words_of(rows[r.doc_id][1])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert r.score < 0
    assert likelihood.score_documents(none, none.doc_id > 0, ranks).count() == 0


def test_disguised_words_are_restored(spark, none):
    # Made-up texts: one mild insult marks the documents labelled 1.
    texts = ["what an idiot he is", "a nice day for all"] * 30 + ["an 1d10t", "i d i o t", "idiiiiot", "idle day", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    assert [r.predicted for r in sorted(scores) if r.doc_id >= 60][:3] == [1, 1, 1]
    assert toxicity.score_toxicity(none, toxicity.train(none, labels)).count() == 0


def test_texts_without_a_label_are_left_out_before_the_join(spark):
    texts = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, ""), (None, "c"), *((i, "d") for i in range(100, 200))], "id long, text string")
    known = spark.createDataFrame([(1, 0), (2, 1), (2, 1), (3, 0), (7, 1)], "id int, label int")
    found = toxicity._with_labels(texts, known)
    assert sorted(map(str, map(tuple, found.collect()))) == ["(0, '')", "(0, 'a')", "(0, 'b')", "(1, None)", "(1, None)"]
    join, _, below = found._jdf.queryExecution().optimizedPlan().toString().partition("getbit")
    assert "Join Inner" in join and below


def page(title: str, paragraphs: list[str]) -> str:
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return f"<html><head><title>x</title></head><body><nav><a href=/>Home</a></nav><div>Daily Paper</div><div id=story><h1>{title}</h1>{body}</div><footer>(c)</footer></body></html>"


def test_main_text_without_template(spark):
    pages = [(i, f"http://a.example/{i}", page(f"Title {i}", [f"First &amp; {i}", f"Second\n  {i}"] * (i + 1)), "x") for i in range(4)]
    table = spark.createDataFrame([*pages, (9, None, None, "x"), (10, "http://b.example/", "<p>One<p>Two <b>2</b>", "x")], "page_id long, url string, html string, text string")
    texts = {r.page_id: r.text for r in wrappers.extract_main_text(table).collect()}
    assert texts[0] == "Title 0\n\nFirst & 0\n\nSecond 0" and texts[9] == "" and texts[10] == "One\n\nTwo 2"
    assert "(p #text /p)+" in wrappers.infer_wrapper([p[2] for p in pages[1:]]).expression


def test_vector_links_match_brute_force(spark):
    r = np.random.default_rng(3)
    centres = r.standard_normal((30, 16))
    x = np.concatenate([centres, centres[:6] + 0.05 * r.standard_normal((6, 16)), centres[:1] + 0.03 * r.standard_normal((30, 16)), centres[:2]]).astype(np.float32)
    table = [(i, v.tolist(), i % 2 if 30 <= i < 36 else 0) for i, v in enumerate(x)] + [(90, None, 0), (91, [0.0] * 16, 0), (92, [float("nan")] * 16, 0), (93, x[0].tolist(), None)]
    found = {v.vec_id: v for v in neighbours.link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    label = np.array([t[2] for t in table[: len(x)]])
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert [found[i].n_links for i in range(len(x))] == (links.sum(axis=1) - 1).tolist()
    assert all(found[i].component_id == i and found[i].n_links == 0 for i in range(90, 94))


def test_vector_groups_that_fill_all_lists_are_joined(spark):
    # Two groups of 20 near copies each; all links between the groups are farther than those within.
    r = np.random.default_rng(8)
    across = np.sqrt(1 - 0.985**2)
    x = np.concatenate([np.tile([1.0, 0.0], (20, 1)), np.tile([0.985, across], (20, 1))])
    x = np.concatenate([x, 1e-3 * r.standard_normal((40, 14))], axis=1)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = neighbours.link_vectors(table).collect()
    assert {(v.n_links, v.component_id) for v in found} == {(39, 0)} and sum(v.kept for v in found) == 1


def test_vector_search_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 16)
    test_vector_groups_that_fill_all_lists_are_joined(spark)
    test_vector_links_match_brute_force(spark)


def test_neighbour_edges_are_found_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame([(1, 2, 0.5), (2, 1, 0.6), (1, 2, 0.5), (3, 1, 0.9)], "node long, other long, near double")
    found = neighbours._nearest(edges.mapInArrow(count, edges.schema)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 0.6), (1, 3, 0.9), (2, 1, 0.6), (3, 1, 0.9)] and seen.value == 4


def test_components_of_repeated_and_empty_links(spark):
    links = [(5, 4), (4, 5), (4, 3), (3, 2), (2, 2), (9, 8), (8, 9), (7, 7), (None, 1), (6, None)]
    found = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {tuple(r) for r in found} == {(5, 2), (4, 2), (3, 2), (9, 8)} and len(found) == 4


def test_long_unseen_words_get_their_whole_probability(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    table = spark.createDataFrame([(0, "some plain words"), (1, "漢字" * 500), (2, "漢字" * 1000)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in likelihood.score_documents(table, table.doc_id == 0, ranks).collect()}
    assert score[1] < -1000 and score[2] == pytest.approx(2 * score[1], rel=0.05)


def test_no_break_spaces_between_spaces_are_encoded_whole():
    folder = os.environ["TOKENIZER_DIR"]
    encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        encoder = packing.Encoder(ranks.read())
    for n in range(1, 20):
        for text in ("a" + " \u00a0" * n + " b", "a" + " \u00a0" * n + "b", " \u00a0" * n, "a" + "\u00a0 " * n + "b"):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encode(text, add_special_tokens=False).ids


def test_texts_stay_when_no_language_is_known(spark):
    table = spark.createDataFrame([(0, "a plain text", None), (1, "12 ...", None), (2, None, None), (3, "漢字", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language.drop_unidentified(table, language.language_profiles(table)).collect()) == [0, 3]


def test_disguise_at_word_ends_and_in_long_runs(spark):
    # Made-up texts: one mild insult marks the documents labelled 1.
    texts = ["what a stupid idea", "a nice day for all", "an idea for the day"] * 30
    hidden = ["$tupid", "so ($tup1d)!", "stup1d+", "5tup!d!", "a s t u p i d", "a s t u p i d i d e a f o r a l l " + "a n i c e d a y " * 9, "-" * 70 + "stup1d"]
    fair = ["a n i c e d a y", "nice!", "a n i c e d a y f o r a l l " * 9]
    docs = spark.createDataFrame(list(enumerate(texts + hidden + fair)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    scores = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert [scores[90 + k] for k in range(len(hidden + fair))] == [1] * len(hidden) + [0] * len(fair)


@pytest.mark.parametrize("around", ["class='content with-sidebar'", "id=no-header"])
def test_article_within_a_marked_element(around):
    article = "<article><h1>Title</h1><p>A first paragraph.</p><div class=share>Share this</div></article>"
    teaser = "<div class=related><article>Read on</article></div>"
    assert wrappers.main_text(f"<body><div>Paper</div><div {around}>{article}{teaser}</div></body>", None, None).startswith("Title\n\nA first paragraph.")
    assert wrappers.main_text(f"<body><main><h2>News</h2><div {around}>{article}</div>{teaser}</main></body>", None, None) == "News\n\nTitle\n\nA first paragraph."
    assert wrappers.main_text(f"<body>{article}{teaser}</body>", None, None) == "Title\n\nA first paragraph."


def test_every_labelled_text_is_learned_from(spark):
    """Made-up texts: a rare word marks few of very many labelled rows."""
    n = 24_000
    rare = F.col("id") % 800 == 0
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.when(rare, "plain zorgle").otherwise("plain words").alias("text"))
    labels = spark.range(n).select(F.col("id").alias("doc_id"), rare.cast("int").alias("toxic"))
    model = toxicity.train(docs, labels)
    positive = n // 800
    assert model.weights["zorgle"] == pytest.approx(math.log((positive + 0.5) / (positive + 1)) - math.log(0.5 / (n - positive + 1)))
