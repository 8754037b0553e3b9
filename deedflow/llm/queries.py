"""Corpus jobs over the document, page and embedding tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm import exact_dedup, language, likelihood, mixing, near_dedup, neighbours, packing, quality, sharding, toxicity, wrappers
from deedflow.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _remainder(modulus: int) -> Column:
    """The row's fold: the checksum of its id as text, by ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes, equal texts together."""
    placed = sharding.assign_shards(_read(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids in windows of at most 1024."""
    return packing.pack_documents(_read(spark, data_dir, "documents"), _ranks_file())


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.words_taken(_read(spark, data_dir, "documents"))


def mark_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row that stays for its text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return exact_dedup.mark_copies(_read(spark, data_dir, "documents"), digest)


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned without the documents whose fold of 4 is 2."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    profiles = language.language_profiles(docs.where(~held_out))
    return language.identify(docs, profiles, held_out.alias("held_out")).select("doc_id", "held_out", "lang_pred", "score")


def mark_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates by shingles of four words, from 80 % similarity."""
    return near_dedup.near_duplicates(_read(spark, data_dir, "documents"), words=4, percent=80)


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learned without the documents whose fold of 7 is 2."""
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    scored = likelihood.score_documents(_read(spark, data_dir, "documents"), ~held_out, _ranks_file(), held_out.alias("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, with labels learned only from documents whose fold of 5 isn't 0."""
    docs, held_out = _read(spark, data_dir, "documents"), F.coalesce(_remainder(5) == 0, F.lit(False))
    model = toxicity.train(docs, _read(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model, held_out.alias("held_out")).select("doc_id", "held_out", "score", "predicted")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, with labels learned only from documents whose fold of 5 isn't 0."""
    docs, held_out = _read(spark, data_dir, "documents"), F.coalesce(_remainder(5) == 0, F.lit(False))
    model = quality.train(docs, _read(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model, held_out.alias("held_out")).select("doc_id", "held_out", "score", "predicted")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_main_text(_read(spark, data_dir, "pages"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near duplicates and its group."""
    return neighbours.link_vectors(_read(spark, data_dir, "embeddings"))
