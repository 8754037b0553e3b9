"""Resumable model enrichment with a stand-in model: retries, stored statuses, reruns and restart.

The model below is made up for the test: it rate-limits the first attempt of some prompts,
fails outright on others, and answers the rest with a fixed JSON reply.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from deedflow.operators.replies import add_model_requests
from deedflow.plans.extract import ReplyStore, resume_extraction


class FlakyModel:
    def __init__(self):
        self.limited: set[str] = set()

    def generate(self, prompt: str) -> str:
        if "limit-me" in prompt and prompt not in self.limited:
            self.limited.add(prompt)
            raise RuntimeError("429 rate limit exceeded")
        if "break-me" in prompt:
            raise ValueError("malformed request")
        return '{"project_name_en": "Sunrise Heights", "Block No": null}'


def _requests(spark):
    rows = [
        (1, "सदनिका नं 101, plain text", None),
        (2, "सदनिका नं 102, limit-me", "A"),
        (3, "सदनिका नं 103, break-me", None),
        (4, "सदनिका नं 101, plain text", None),  # same text as deed 1: one request for both
    ]
    deeds = spark.createDataFrame(rows, "row_seq bigint, propertydescription string, block_no string")
    return add_model_requests(deeds, "stand-in-model")


def test_resume_asks_pending_once_and_stores_every_attempt(spark):
    store = ReplyStore(spark, os.path.join(tempfile.mkdtemp(prefix="replies-"), "store"))
    requests = _requests(spark)
    asked = resume_extraction(requests, store, FlakyModel, partitions=2, backoff_seconds=0.0)
    assert sorted(r.row_seq for r in asked.collect()) == [1, 2, 3, 4]

    stored = store.read()
    by_deed = {(r.row_seq, r.attempt): r.status for r in stored.collect()}
    assert by_deed[(1, 1)] == "ok" and by_deed[(4, 1)] == "ok"
    assert by_deed[(2, 1)] == "rate_limited" and by_deed[(2, 2)] == "ok"
    assert by_deed[(3, 1)] == "error" and (3, 2) not in by_deed

    # A rerun asks only the deed without an ok reply, and records its earlier attempt.
    again = resume_extraction(requests, store, FlakyModel, partitions=2, backoff_seconds=0.0)
    assert [(r.row_seq, r.stored_attempts) for r in again.collect()] == [(3, 1)]
    assert store.read().where(F.col("row_seq") == 3).count() == 2

    # With only the succeeded deeds requested, nothing is pending and nothing is stored.
    before = store.read().count()
    done = requests.where(F.col("row_seq") != 3)
    assert resume_extraction(done, store, FlakyModel, backoff_seconds=0.0).count() == 0
    assert store.read().count() == before


def test_restart_ignores_earlier_replies(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="replies-"), "store")
    requests = _requests(spark)
    resume_extraction(requests, ReplyStore(spark, path), FlakyModel, backoff_seconds=0.0)

    reopened = ReplyStore(spark, path)
    asked = resume_extraction(requests, reopened, FlakyModel, restart=True, backoff_seconds=0.0)
    assert sorted((r.row_seq, r.stored_attempts) for r in asked.collect()) == [(1, 0), (2, 0), (3, 0), (4, 0)]
    assert {r.row_seq for r in reopened.read().collect()} == {1, 2, 3, 4}
    assert ReplyStore(spark, path).read().where(F.col("status") == "ok").count() == 3
