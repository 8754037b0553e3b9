"""Service runs in committed rounds: what a stopped run keeps, and what the next one asks for.

Services, addresses and replies are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deedflow.operators.geocode import geocode, geocode_in_rounds
from deedflow.operators.keyed import in_rounds
from deedflow.plans.extract import ReplyStore, resume_extraction


class LosesConnection(ReplyStore):
    """Fails while it writes its second round."""

    def append(self, rows):
        if self._round == 1:
            rows = rows.withColumn("status", F.raise_error(F.lit("connection lost")).cast("string"))
        super().append(rows)


class Answers:
    def generate(self, prompt):
        if "limited" in prompt:
            raise RuntimeError("quota exceeded")
        if "silent" in prompt:
            raise ValueError
        return prompt.upper()


def _requests(spark, n=10):
    rows = [(i, f"key{i}", {7: "limited", 8: "silent"}.get(i, f"text {i}")) for i in range(n)]
    return spark.createDataFrame(rows, "row_seq bigint, request_key string, prompt string")


@pytest.mark.parametrize("size", [1, 3, 100])
def test_rounds_hold_each_row_once(spark, size):
    rows = spark.createDataFrame([(f"k{i % 7}", i) for i in range(20)], "key string, n int")
    rounds = [r.collect() for r in in_rounds(rows, "key", size, "rounds")]
    assert sorted(r["n"] for part in rounds for r in part) == list(range(20))
    assert all(len({r["key"] for r in part}) <= size for part in rounds)
    assert len(rounds) == -(-7 // size)
    assert list(in_rounds(rows.where("false"), "key", size, "rounds")) == []


def test_rounds_are_stored_in_few_files(spark):
    rows = spark.range(0, 400, 1, 8).select((F.col("id") % 20).cast("string").alias("key"), "id")
    rounds = list(in_rounds(rows, "key", 2, "rounds"))
    assert len(rounds) == 10 and len(rounds[0].inputFiles()) == 10


def test_stopped_run_loses_one_round_and_the_next_asks_for_the_rest(spark, tmp_path):
    path, requests = str(tmp_path / "store"), _requests(spark)
    with pytest.raises(Exception, match="connection lost"):
        resume_extraction(requests, LosesConnection(spark, path), Answers, backoff_seconds=0.0, round_size=4)
    kept = {r["row_seq"] for r in ReplyStore(spark, path).read().collect()}
    assert len(kept) == 4
    done = {r["row_seq"] for r in ReplyStore(spark, path).read().where("status = 'ok'").collect()}

    store = ReplyStore(spark, path)
    asked = resume_extraction(requests, store, Answers, backoff_seconds=0.0, round_size=4).collect()
    assert {r["row_seq"] for r in asked} == set(range(10)) - done
    ok = store.read().where("status = 'ok'")
    assert ok.count() == ok.select("row_seq").distinct().count() == 8
    assert {r["reply"] for r in store.read().where("row_seq = 8").collect()} == {None}
    ledger = store.rounds().collect()
    assert len(ledger) >= 3 and sum(r["ok"] for r in ledger) == 8 and sum(r["rate_limited"] for r in ledger) % 3 == 0

    resume_extraction(requests, ReplyStore(spark, path), Answers, backoff_seconds=0.0, round_size=4)
    assert ReplyStore(spark, path).read().where("status = 'ok'").count() == 8


class OneBadAddress:
    def lookup(self, addresses):
        if "bad" in addresses:
            raise ValueError("cannot read an address")
        return [(1.0, 2.0) if a.startswith("found") else None for a in addresses]


class Mended(OneBadAddress):
    def lookup(self, addresses):
        if any(a.startswith("found") for a in addresses):
            raise AssertionError("asked again for a known address")
        return [(3.0, 4.0) for _ in addresses]


def test_one_bad_address_leaves_the_others_their_answers(spark):
    addresses = [f"found {i}" for i in range(20)] + ["lost 1", "lost 2", "bad"]
    df = spark.createDataFrame([(a,) for a in addresses], "address string")
    got = {r["address"]: (r["status"], r["lat"]) for r in geocode(df, OneBadAddress, partitions=1).collect()}
    assert got == {a: {"f": ("hit", 1.0), "l": ("miss", None), "b": ("error", None)}[a[0]] for a in addresses}


def test_geocoding_goes_on_from_stored_answers(spark, tmp_path):
    path = str(tmp_path / "answers")
    df = spark.createDataFrame([("found 1",), ("found 2",), ("bad",)], "address string")
    first = geocode_in_rounds(df, OneBadAddress, path, partitions=1, round_size=2)
    assert {r["address"]: r["status"] for r in first.collect()} == {"found 1": "hit", "found 2": "hit", "bad": "error"}
    again = geocode_in_rounds(df.where("address <> 'found 2'"), Mended, path, partitions=1)
    assert {r["address"]: (r["status"], r["lat"]) for r in again.collect()} == {"found 1": ("hit", 1.0), "bad": ("hit", 3.0)}
