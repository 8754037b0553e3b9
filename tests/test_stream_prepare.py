"""The continuous prepare job against batch preparation of the same rows.

The odd-rows copy of the deeds (nulls, empty rows, repeated deeds) is cut into export files by
``row_seq`` range.  The files arrive out of order (the lowest range last), so repeated deeds
first kept from a later file must be superseded by their earlier copy.  The stream runs over
part of the files, stops, and restarts after the rest arrive.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from deedflow.plans.prepare import prepare_deeds
from deedflow.schemas import DEED_IDENTITY
from deedflow.sources.tables import read_table
from deedflow.streaming import prepare
from deedflow.streaming.prepare import STREAM_COLUMNS, prepare_batch, read_prepared_stream, start_prepare_stream

from tests.conftest import rows

RANGES = [(2001, 4000), (4001, 10**9), (1, 2000)]


def _arrive(deeds, export_dir, lo, hi):
    deeds.where(F.col("row_seq").between(lo, hi)).coalesce(1).write.mode("append").parquet(export_dir)


def test_stream_equals_batch_after_restart(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-test-")
    export_dir, out_dir, checkpoint = (os.path.join(base, n) for n in ("exports", "out", "checkpoint"))
    deeds = read_table(spark, odd, "deeds")
    deed_types, villages = read_table(spark, odd, "deed_types"), read_table(spark, odd, "village_directory")

    for lo, hi in RANGES[:2]:
        _arrive(deeds, export_dir, lo, hi)
    start_prepare_stream(spark, export_dir, deed_types, villages, out_dir, checkpoint).awaitTermination()
    first = read_prepared_stream(spark, out_dir).count()

    lo, hi = RANGES[2]
    _arrive(deeds, export_dir, lo, hi)
    start_prepare_stream(spark, export_dir, deed_types, villages, out_dir, checkpoint).awaitTermination()

    got = read_prepared_stream(spark, out_dir)
    want = prepare_deeds(deeds, deed_types, villages).select(*STREAM_COLUMNS)
    assert first > 0
    assert rows(got) == rows(want)
    superseded = spark.read.parquet(os.path.join(out_dir, "superseded")).count()
    assert superseded > 0, "the late low range should supersede copies kept from later files"


def test_replayed_batch_adds_nothing(spark, odd):
    out_dir = os.path.join(tempfile.mkdtemp(prefix="stream-replay-"), "out")
    deeds = read_table(spark, odd, "deeds").where(F.col("row_seq") <= 1500)
    deed_types, villages = read_table(spark, odd, "deed_types"), read_table(spark, odd, "village_directory")
    batch = deeds.where(F.col("propertydescription").isNotNull())
    prepare_batch(batch, 0, deed_types, villages, out_dir)
    once = rows(read_prepared_stream(spark, out_dir))
    prepare_batch(batch, 0, deed_types, villages, out_dir)
    assert rows(read_prepared_stream(spark, out_dir)) == once
    prepare_batch(batch, 1, deed_types, villages, out_dir)
    assert rows(read_prepared_stream(spark, out_dir)) == once


def test_each_row_of_a_batch_is_prepared_once(spark, odd):
    out_dir = os.path.join(tempfile.mkdtemp(prefix="stream-once-"), "out")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    deeds = read_table(spark, odd, "deeds").where("row_seq <= 300 and propertydescription is not null")
    deed_types, villages = read_table(spark, odd, "deed_types"), read_table(spark, odd, "village_directory")
    prepare_batch(deeds.mapInArrow(count, deeds.schema), 0, deed_types, villages, out_dir)
    assert seen.value == deeds.count() > 0


def test_a_batch_is_compared_with_earlier_ones_once(spark, odd, monkeypatch):
    out_dir = os.path.join(tempfile.mkdtemp(prefix="stream-compared-"), "out")
    deeds = read_table(spark, odd, "deeds").where("row_seq <= 600 and propertydescription is not null")
    deed_types, villages = read_table(spark, odd, "deed_types"), read_table(spark, odd, "village_directory")
    prepare_batch(deeds.where("row_seq > 300"), 0, deed_types, villages, out_dir)
    seen, read = spark.sparkContext.accumulator(0), prepare._read_or_empty

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(prepare, "_read_or_empty", lambda *a: read(*a).mapInArrow(count, a[2]))
    prepare_batch(deeds, 1, deed_types, villages, out_dir)
    assert seen.value == spark.read.parquet(os.path.join(out_dir, "keys")).where("batch_id = 0").count() > 0


def test_batches_hold_only_the_columns_that_are_used(spark, odd, monkeypatch):
    base, columns = tempfile.mkdtemp(prefix="stream-columns-"), []
    export_dir, out_dir, checkpoint = (os.path.join(base, n) for n in ("exports", "out", "checkpoint"))
    _arrive(read_table(spark, odd, "deeds"), export_dir, 1, 100)
    monkeypatch.setattr(prepare, "prepare_batch", lambda batch, *a: columns.append(batch.columns))
    start_prepare_stream(spark, export_dir, None, None, out_dir, checkpoint).awaitTermination()
    assert columns == [["row_seq", *DEED_IDENTITY]]
