"""Input tables: declared-schema reads, required-column checks and header normalisation."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.schemas import RAW_DEED_COLUMNS, TABLES


class MissingColumnsError(ValueError):
    """A table lacks columns a job requires."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def require_columns(df: DataFrame, required: list[str], what: str = "table") -> None:
    """Fail, naming every missing column, unless ``df`` has all of ``required``."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table and give it its declared column types.

    Only the declared columns are selected, so Parquet column pruning still applies to
    whatever the caller selects afterwards.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLES[name]
    require_columns(df, [f.name for f in schema.fields], name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw deed export."""
    return read_table(spark, data_dir, "deeds")


def load_raw_deeds(deeds: DataFrame) -> DataFrame:
    """Validate a raw export and drop rows that cannot be used.

    The 18 raw columns are required (the error names all missing ones).  Rows without a
    description are dropped, which covers rows null in all 18, so that a scan reads only the
    columns that later steps use.  Nothing else changes: repeated deeds stay, text is untouched,
    and provenance columns ride along.
    """
    require_columns(deeds, RAW_DEED_COLUMNS, "deed export")
    return deeds.where(F.col("propertydescription").isNotNull())


def load_report(deeds: DataFrame) -> DataFrame:
    """Counts of raw rows, rows dropped as empty and rows dropped for a missing description."""
    require_columns(deeds, RAW_DEED_COLUMNS, "deed export")
    empty = F.coalesce(*[F.col(c).cast("string") for c in RAW_DEED_COLUMNS]).isNull()
    return deeds.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(empty).alias("dropped_empty"),
        F.count_if(~empty & F.col("propertydescription").isNull()).alias("dropped_without_description"),
    )


_HEADER_CHARS = re.compile(r"[()/.,*\-\s]")


def normalise_header(name: str) -> str:
    """snake_case a foreign header: ``( ) / . , * -`` and white space become ``_``; outer ``_`` go."""
    return _HEADER_CHARS.sub("_", name).strip("_").lower()


def normalise_headers(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalise_header`; two names meeting in one result fail."""
    new = [normalise_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)


def header_mapping(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its original and normalised name (fails on collisions)."""
    normalise_headers(df)
    rows = [(c, normalise_header(c)) for c in df.columns]
    return spark.createDataFrame(rows, "original string, normalised string")
