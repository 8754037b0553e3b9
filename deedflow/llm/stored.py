"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deedflow.session import work_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet under ``spark.checkpoint.dir`` and read back, which cuts their lineage."""
    path = work_path(rows.sparkSession, name, unique=True)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
