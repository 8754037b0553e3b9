"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Jobs that persist state (reply stores, geocode caches, category outputs) need a folder that
every executor can reach.  On a cluster that folder is the one named by ``spark.checkpoint.dir``;
we read it from the session and never invent a machine-local one there.  Only a local-mode
session without that setting gets a private folder, created once per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "deedflow") -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UI off, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Settings that suit the deed plans; call it where a session is created, the library's readers don't.

    The plans carry wide projections of text expressions (title case, floor, unit and area
    rules).  Catalyst's constraint propagation then spends seconds to minutes inferring filters
    from every alias, and infers nothing these plans can use, so it is switched off.  Adaptive
    execution stays on so joins and skewed partitions are re-planned at run time.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the directory set on the SparkContext).  A local-mode
    session without one gets a fresh private folder; a cluster session without one is an error,
    because a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = sc.applicationId
    if key not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="deedflow-")
    sc.setCheckpointDir(_LOCAL_WORK_DIRS[key])
    return _LOCAL_WORK_DIRS[key]


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared work folder; ``unique`` appends a fresh run id."""
    base = os.path.join(checkpoint_dir(spark), "deedflow", *parts)
    if unique:
        base = os.path.join(base, uuid.uuid4().hex)
    return base
