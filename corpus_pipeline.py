"""From raw documents to packed training windows, one stored stage after another.

1. language: documents in which no language can be identified go; if no document has a known
   language to learn from, only those without a letter.
2. exact copies: one document of each text stays.
3. near copies: one document of each group of near duplicates stays.
4. mix: sources are mixed to their target weights; a document may go or come several times.
5. pack: the tokens of all documents are laid out in windows.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; all but the last keep the
columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from deedflow.llm import exact_dedup, language, mixing, near_dedup, packing
from deedflow.llm.stored import stored
from deedflow.sources.tables import table_path


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language.drop_unidentified(docs, language.language_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_identified),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed windows of the folder's documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
