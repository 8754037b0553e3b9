"""Language-model enrichment as a resumable, at-least-once table job.

Requests are keyed by content (model name plus prompt), so a description that appears in many
deeds is asked once.  Calls run inside ``mapInPandas`` tasks with a client built on the
executor by a caller-supplied factory; concurrency is capped by the number of partitions.
Every reply is appended to a reply store before anything joins it, and a rerun asks only the
keys that have no successful reply yet.  Because Spark may recompute a task, the store may hold
copies; readers pick one reply per deed deterministically.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.text import blank_to_null, strip_ws

# Keys the model is asked to fill, in the order they are listed in the prompt.
EXTRACTION_KEYS = ["project_name_en", "Block No", "Carpet_Area", "BuildUp_Area", "Saleable_Area",
                   "Terrace_Area", "Balcony_Area", "Other_Area"]

PROMPT_TEMPLATE = (
    "Read the Marathi property description below and answer with one JSON object only.\n"
    "Keys: " + ", ".join(EXTRACTION_KEYS) + ".\n"
    "project_name_en: every building or project name in the text, in English, comma-separated.\n"
    "Block No: the given block value in English, digits unchanged.\n"
    "The six area keys: each area with its unit as written (for example \"58.96 sq.m\"), or null.\n"
    "Block value: \"%s\"\n"
    "Description:\n\"\"\"%s\"\"\""
)

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def add_model_requests(deeds: DataFrame, model: str, text_col: str = "propertydescription",
                       block_col: str = "block_no") -> DataFrame:
    """Add ``prompt`` and ``request_key`` (SHA-256 of model name and prompt) to each deed."""
    prompt = F.format_string(PROMPT_TEMPLATE, F.coalesce(F.col(block_col), F.lit("")),
                             F.coalesce(F.col(text_col), F.lit("")))
    key = F.sha2(F.concat(F.lit(model), F.lit("\u0000"), prompt), 256)
    return deeds.withColumns({"prompt": prompt, "request_key": key})


def latest_model_replies(replies: DataFrame) -> DataFrame:
    """The reply that counts for each deed, plus the number of distinct stored attempts.

    Successful replies win, the highest attempt first, then the latest and the highest id;
    without one, the latest reply counts.  Identical stored copies count once.
    """
    ok = F.col("status") == "ok"
    rank = F.struct(ok.alias("ok"), F.when(ok, F.col("attempt")).otherwise(F.lit(0)).alias("a"),
                    F.col("replied_at"), F.col("reply_id"))
    row = F.struct("reply_id", "attempt", "status", "reply")
    return (replies.groupBy("row_seq")
            .agg(F.max_by(row, rank).alias("r"), F.count_distinct("reply_id").alias("attempts"))
            .select("row_seq", "r.reply_id", "r.attempt", "r.status", "r.reply", "attempts"))


def reply_body(reply):
    """Reply text without outer white space, an opening code fence with its language, and a closing one."""
    return strip_ws(F.regexp_replace(F.regexp_replace(strip_ws(reply), "^`{3}[a-zA-Z]*", ""), "`{3}$", ""))


def parse_model_replies(latest: DataFrame) -> DataFrame:
    """Project name and block out of the chosen replies; fences and broken JSON are tolerated.

    A reply that is not ``ok`` or not one JSON object is *failed*: null name, no block.
    """
    body, listed = F.col("_body"), F.col("_listed")
    # Within brackets, text after the object is an error or a second element.
    as_list = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)
    read = latest.withColumn("_body", reply_body(F.col("reply"))).withColumn("_listed", as_list)
    looks_like_object = body.startswith("{") & body.endswith("}")
    obj = F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))
    usable = (F.col("status") == "ok") & looks_like_object & obj.isNotNull()
    names = F.filter(F.transform(F.split(obj["project_name_en"], ","), lambda s: strip_ws(s)), lambda s: s != "")
    name = blank_to_null("_names")
    return read.withColumn("_names", F.array_join(names, ",")).select(
        "row_seq",
        usable.alias("parsed"),
        F.when(usable, name).alias("project_name_en"),
        F.coalesce(usable & F.map_contains_key(obj, "Block No"), F.lit(False)).alias("has_block"),
        F.when(usable, obj["Block No"]).alias("block_no"),
    )


def pending_requests(requests: DataFrame, store: DataFrame | None, restart: bool = False) -> DataFrame:
    """Deeds that still need a call: no ``ok`` row in the store, with their stored attempt count."""
    if restart or store is None:
        return requests.withColumn("stored_attempts", F.lit(0).cast("bigint"))
    done = store.where(F.col("status") == "ok").select("row_seq").distinct()
    attempts = store.groupBy("row_seq").agg(F.count_distinct("reply_id").alias("stored_attempts"))
    return (requests.join(done, "row_seq", "left_anti")
            .join(attempts, "row_seq", "left")
            .withColumn("stored_attempts", F.coalesce("stored_attempts", F.lit(0)).cast("bigint")))


def _is_rate_limit(message: str) -> bool:
    m = message.lower()
    return "quota" in m or "rate limit" in m


def call_model(requests: DataFrame, client_factory: Callable[[], object], *, partitions: int = 8,
               max_attempts: int = 3, backoff_seconds: float = 30.0) -> DataFrame:
    """Ask the model once per distinct ``request_key``; every attempt becomes a reply-store row of each deed with that key.

    ``client_factory`` runs on the executor and returns an object with ``generate(prompt) -> str``.
    Only rate-limit errors are retried, up to ``max_attempts``, after ``backoff_seconds * attempt``;
    any other error is recorded as ``error``.  The reply of a failed attempt is the error's text,
    null without one.  ``partitions`` caps the concurrent calls.

    Deeds with the same key meet in one task, next to each other, so that the answers needn't be
    joined to the deeds again.  ``reply_id`` is a hash of request key, deed and attempt, so a
    recomputed task writes the same id again and readers treat the two rows as copies.
    """
    def ask(client, prompt: str) -> list[tuple]:
        attempts = []
        for attempt in range(1, max_attempts + 1):
            try:
                reply, status = client.generate(prompt), "ok"
            except Exception as exc:
                reply, status = str(exc) or None, "rate_limited" if _is_rate_limit(str(exc)) else "error"
            attempts.append((attempt, status, pd.Timestamp.now(tz="UTC").tz_localize(None), reply))
            if status != "rate_limited":
                break
            if attempt < max_attempts and backoff_seconds > 0:
                time.sleep(backoff_seconds * attempt)
        return attempts

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, asked, attempts = client_factory(), None, []
        for batch in batches:
            out = []
            for row_seq, key, prompt in zip(batch["row_seq"], batch["request_key"], batch["prompt"]):
                if key != asked:
                    asked, attempts = key, ask(client, prompt)
                out += [(key, row_seq, *attempt) for attempt in attempts]
            yield pd.DataFrame(out, columns=["request_key", "row_seq", "attempt", "status", "replied_at", "reply"])

    schema = "request_key string, row_seq bigint, attempt int, status string, replied_at timestamp, reply string"
    keyed = requests.where(F.col("request_key").isNotNull()).select("row_seq", "request_key", "prompt")
    calls = keyed.repartition(partitions, "request_key").sortWithinPartitions("request_key").mapInPandas(run, schema)
    return calls.select(F.xxhash64("request_key", "row_seq", "attempt").alias("reply_id"), "row_seq", "attempt", "status", "replied_at", "reply")
