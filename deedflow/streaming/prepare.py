"""Continuous stage one: prepare deed export files as they arrive, resumable after a stop.

The export folder is read as a file stream, one or more files per micro-batch.  Row rules that
need no history (validation, title case, date cells) run on the stream itself; everything that
depends on earlier batches runs in ``foreachBatch`` on a static frame:

* **Dedupe across batches.**  A key store remembers, per deed identity, the lowest ``row_seq``
  kept so far.  Each batch first keeps its own lowest row per identity (a grouped ``min_by``,
  combined map-side), then meets the store: an identity already kept with a lower ``row_seq`` is
  dropped; a new one is kept; one that arrives with a *lower* ``row_seq`` than the stored row
  is kept and the stored row is recorded as superseded, so the kept row is always the lowest.
* **Idempotent batches.**  Outputs, keys and superseded rows are written under ``batch_id=<n>``
  with dynamic partition overwrite, and a batch compares only with keys of earlier batches.
  A batch that is replayed after a failure rewrites exactly its own rows.
* **Progress.**  The stream's checkpoint holds the processed files and committed batches, so a
  restart resumes with the first unfinished batch.

The store is probed with the batch's identity hashes broadcast (the batch is bounded by
``files_per_batch``), so the growing store is scanned but never shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators.deeds import CATEGORIES, categorise_deeds, format_date_cells, map_villages, title_case_description
from deedflow.operators.description import add_floor_unit_type
from deedflow.operators.keyed import first_per_key, row_digest
from deedflow.schemas import DEED_IDENTITY, TABLES
from deedflow.session import work_path
from deedflow.sources.tables import load_raw_deeds

STREAM_COLUMNS = ["row_seq", "property_category", "igr_village", "floor_no", "unit_no", "property_type"]


def _paths(out_dir: str) -> dict[str, str]:
    return {name: os.path.join(out_dir, name) for name in ("prepared", "keys", "superseded")}


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def prepare_batch(batch: DataFrame, batch_id: int, deed_types: DataFrame, villages: DataFrame, out_dir: str) -> None:
    """Prepare one micro-batch, dedupe it against earlier batches and store the kept rows.

    The text rules run once, over the batch's rows; everything after them reads the few columns that are
    stored from them.
    """
    spark = batch.sparkSession
    paths, path = _paths(out_dir), work_path(spark, "stream_batches", unique=True)
    (add_floor_unit_type(map_villages(categorise_deeds(batch.withColumn("_identity", row_digest(DEED_IDENTITY)), deed_types), villages))
     .select("_identity", *STREAM_COLUMNS).write.parquet(path))
    rows = first_per_key(spark.read.parquet(path), ["_identity"], "row_seq")
    store = _read_or_empty(spark, paths["keys"], "_identity string, row_seq bigint, batch_id bigint")
    earlier = (store.where(F.col("batch_id") < batch_id)
               .join(rows.select("_identity"), "_identity", "left_semi")
               .groupBy("_identity").agg(F.min("row_seq").alias("_old_seq")))
    wins = F.col("_old_seq").isNull() | (F.col("row_seq") < F.col("_old_seq"))
    kept = rows.join(earlier, "_identity", "left").where(wins).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()

    def store_rows(df: DataFrame, name: str, *folders: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders, "batch_id").parquet(paths[name]))

    store_rows(kept.where(F.col("property_category").isin(*CATEGORIES)).select(*STREAM_COLUMNS, "batch_id"), "prepared", "property_category")
    store_rows(kept.where(F.col("_old_seq").isNotNull()).select(F.col("_old_seq").alias("row_seq"), "batch_id"), "superseded")
    # Last, as Spark drops persisted rows that were derived from a path once it is written.
    store_rows(kept.select("_identity", "row_seq", "batch_id"), "keys")
    kept.unpersist()


def start_prepare_stream(spark: SparkSession, export_dir: str, deed_types: DataFrame, villages: DataFrame,
                         out_dir: str, checkpoint: str, *, files_per_batch: int = 1,
                         registration_mdy: bool = True, execution_mdy: bool = True,
                         available_now: bool = True, processing_time: str | None = None):
    """Start the continuous prepare job over the Parquet export files in ``export_dir``.

    ``available_now`` processes every file present and stops (a restartable catch-up run);
    otherwise ``processing_time`` sets the trigger interval of a long-running query.
    Returns the ``StreamingQuery``.
    """
    raw = (spark.readStream.schema(TABLES["deeds"]).option("maxFilesPerTrigger", files_per_batch)
           .parquet(export_dir))
    # A large file may be read by a single task; the text rules then still run on all cores.
    spread = load_raw_deeds(raw).repartition("row_seq")
    # A batch isn't optimised together with its reading, so the columns that it needs are named here.
    rows = format_date_cells(title_case_description(spread), registration_mdy, execution_mdy).select("row_seq", *DEED_IDENTITY)
    writer = (rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda b, i: prepare_batch(b, i, deed_types, villages, out_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_prepared_stream(spark: SparkSession, out_dir: str, category: str | None = None) -> DataFrame:
    """The stream's current result: stored prepared rows minus rows superseded by a lower ``row_seq``."""
    paths = _paths(out_dir)
    prepared = spark.read.parquet(paths["prepared"])
    if category:
        prepared = prepared.where(F.col("property_category") == category)
    superseded = _read_or_empty(spark, paths["superseded"], "row_seq bigint, batch_id bigint")
    return prepared.join(superseded.select("row_seq"), "row_seq", "left_anti").select(*STREAM_COLUMNS)
