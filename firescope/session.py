"""Session helpers: a local session for tests and tools, and the shared scratch
folder every job writes its tables under.

On a cluster the folder comes from the session's `spark.checkpoint.dir`, which
names storage every executor can reach.  Only when that is unset (a local run
or a test) is a fresh local folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "firescope") -> SparkSession:
    """Local session tuned for small data: AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, created locally if unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions have no SparkContext; the server's setting rules.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir on the Spark Connect server")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="firescope-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_dir(spark: SparkSession, name: str) -> str:
    """The lasting folder of a table that each run replaces.

    Tables lie under `spark.firescope.tables.dir`, or else in the folder
    `tables` of `spark.checkpoint.dir`.  Only a local session without either
    keeps them for itself.
    """
    try:
        named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    except Exception:
        named = None  # a Spark Connect session has no SparkContext
    root = spark.conf.get("spark.firescope.tables.dir", None) or f"{(named or checkpoint_root(spark)).rstrip('/')}/tables"
    return f"{root.rstrip('/')}/{name}"


def reused(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and cut its lineage.

    For aggregates (per file, per province and day, ...) that several
    branches of a plan read: without this each branch would repeat the
    row-level pass that produced them.  The rows go to the session's shared
    checkpoint folder, so the result survives a lost executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like `reused`, for results that grow with the rows: kept as Parquet, which takes a fraction of the space.

    Steps that read it also load only the columns they need.
    """
    path = f"{new_run_dir(df.sparkSession, 'stored')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
