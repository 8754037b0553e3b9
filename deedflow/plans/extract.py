"""Stage two: area texts, block and model-read project names for prepared deeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators.description import add_area_texts, add_block
from deedflow.operators.keyed import in_rounds
from deedflow.operators.replies import (
    call_model, latest_model_replies, parse_model_replies, pending_requests,
)
from deedflow.session import work_path

REVIEW_COLUMNS = ["row_seq", "property_category", "project_name_en", "block_no", "carpet_area", "buildup_area",
                  "saleable_area", "terrace_area", "balcony_area", "other_area", "carpet_area_sqmt",
                  "buildup_area_sqmt", "saleable_area_sqmt", "terrace_area_sqmt", "balcony_area_sqmt",
                  "other_area_sqmt", "llm_processed"]


def read_replies(reply_store: DataFrame) -> DataFrame:
    """What the reply that counts for each deed says: one narrow row per deed."""
    return parse_model_replies(latest_model_replies(reply_store))


def extract_attributes(prepared: DataFrame, replies: DataFrame) -> DataFrame:
    """Add area texts and square metres, block, ``project_name_en`` and ``llm_processed``.

    ``replies`` comes from :func:`read_replies`.  Only Sale deeds take stored replies: a usable reply sets the project name, and its
    ``Block No`` (when the key is present) replaces the block read from the text.
    """
    d = add_block(add_area_texts(prepared))
    parsed = replies.select(
        "row_seq", F.col("parsed").alias("_parsed"), F.col("project_name_en").alias("_name"),
        F.col("has_block").alias("_has_block"), F.col("block_no").alias("_block"))
    d = d.join(parsed, "row_seq", "left")
    sale = F.col("property_category") == "Sale"
    usable = sale & F.coalesce(F.col("_parsed"), F.lit(False))
    return (d.withColumns({
        "project_name_en": F.when(usable, F.col("_name")),
        "block_no": F.when(usable & F.col("_has_block"), F.col("_block")).otherwise(F.col("block_no")),
        "llm_processed": F.when(usable, F.lit("Yes")).otherwise(F.lit("No")),
    }).drop("_parsed", "_name", "_has_block", "_block"))


def write_review_table(extracted: DataFrame, path: str) -> None:
    """Write the fields reviewers check, one row per deed, replacing earlier output."""
    extracted.select(*REVIEW_COLUMNS, "propertydescription").write.mode("overwrite").parquet(path)


STORED_REPLIES = ("reply_id bigint, row_seq bigint, attempt int, status string, replied_at timestamp, reply string, "
                  "round int, generation int")


class ReplyStore:
    """Append-only store of model replies, kept in generations and rounds under one folder.

    Every append is one round, visible as a whole once it's written; what a stopped job left behind
    isn't read.  A restart opens a new, empty generation instead of deleting earlier replies;
    readers see only the newest one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._generation, self._round = self._stored_rounds()
        self._fresh = False

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(STORED_REPLIES).parquet(self.path)

    def _stored_rounds(self) -> tuple[int | None, int]:
        """The newest generation, or ``None`` in an empty store, and the last round."""
        try:
            row = self._stored().agg(F.max("generation"), F.coalesce(F.max("round"), F.lit(0))).first()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None, 0
            raise
        return row[0], row[1]

    def restart(self) -> None:
        """Open a new generation: later reads ignore every reply stored so far."""
        self._generation = 0 if self._generation is None else self._generation + 1
        self._fresh = True

    def read(self) -> DataFrame | None:
        """Replies of the current generation, or ``None`` when it holds none."""
        if self._generation is None or self._fresh:
            return None
        return self._stored().where(F.col("generation") == self._generation).drop("generation", "round")

    def rounds(self) -> DataFrame:
        """The ledger: replies of each stored round by status, and when the last of them came."""
        counts = {status: F.count_if(F.col("status") == status).alias(status) for status in ("ok", "rate_limited", "error")}
        return self._stored().groupBy("generation", "round").agg(*counts.values(), F.max("replied_at").alias("last_reply_at"))

    def append(self, rows: DataFrame) -> None:
        """Store ``rows`` as the next round."""
        if self._generation is None:
            self._generation = 0
        self._round += 1
        (rows.withColumns({"round": F.lit(self._round), "generation": F.lit(self._generation)}).write.mode("append")
         .partitionBy("generation").parquet(self.path))
        self._fresh = False


def resume_extraction(requests: DataFrame, store: ReplyStore, client_factory, *, restart: bool = False, partitions: int = 8,
                      max_attempts: int = 3, backoff_seconds: float = 30.0, round_size: int = 50_000) -> DataFrame:
    """One resumable model run over ``requests`` (from :func:`add_model_requests`).

    Deeds with an ``ok`` reply in the store are skipped.  The rest are asked in rounds of at most
    ``round_size`` distinct requests, each once and again on rate limits, up to ``max_attempts``
    times.  A round's attempts are stored before the next round starts, so a run that is stopped
    loses one round at most, and the next run asks only for what is left.  With nothing pending no
    call is made.  ``restart`` opens a new store generation first, so every deed is pending again.
    Returns the deeds asked in this run with their earlier attempt counts (stored as a work table,
    so later reads do not re-evaluate against the grown store).
    """
    spark = requests.sparkSession
    if restart:
        store.restart()
    path = work_path(spark, "pending_requests", unique=True)
    pending_requests(requests, store.read()).write.parquet(path)
    pending = spark.read.parquet(path)
    for asked in in_rounds(pending.select("row_seq", "request_key", "prompt"), "request_key", round_size, "request_rounds"):
        store.append(call_model(asked, client_factory, partitions=partitions, max_attempts=max_attempts, backoff_seconds=backoff_seconds))
    return pending.select("row_seq", "stored_attempts")
