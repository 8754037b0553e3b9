"""Shared fixtures: one local Spark session and the folder of generated test tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from deedflow.session import tune_session

TABLES = ["deeds", "projects", "corrections", "correction_reviewers", "model_replies", "geocode_cache", "geocoder_answers",
          "village_directory", "deed_types", "floor_words", "sro_offices", "bhk_keywords", "postal_directory"]


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    tune_session(s)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    return con


def rows(df, key=None):
    """Rows of a Spark frame as sorted tuples (floats rounded to 6 places)."""
    out = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def sql_rows(con, sql):
    out = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in con.sql(sql).fetchall()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def one_col_frame(spark, values, name="t", dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} {dtype}")
