"""Session construction and the shared scratch folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session (tests, a laptop) may
have it unset; :func:`scratch_root` then sets one under a new temporary folder.
On a cluster a missing setting is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

from indicator_mart.catalog import BROADCAST_BYTES

_SCRATCH_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", app: str = "indicator_mart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    ANSI mode stays on, the session time zone is UTC and adaptive execution is
    enabled so shuffles are coalesced and skewed join partitions are split at
    run time.  The web UI is off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", str(BROADCAST_BYTES))
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", str(BROADCAST_BYTES))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get(_SCRATCH_KEY, None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_SCRATCH_KEY} to a folder that all executors share")
        local = tempfile.mkdtemp(prefix="indicator-mart-")
        spark.conf.set(_SCRATCH_KEY, local)
        spark.sparkContext.setCheckpointDir(local)
        current = spark.sparkContext.getCheckpointDir()
    return current


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, below the shared scratch root."""
    root = scratch_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialise(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    A reliable checkpoint: the files survive the loss of the executors that
    computed them, unlike a local checkpoint or a cache.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df):
    """Write ``df`` as a Parquet table in the shared scratch folder and read it from there.

    For rows in the number of a table's: column files take a small part of the room
    that a checkpoint of the same rows takes, and later steps read only their columns.
    """
    path = f"{new_scratch_dir(df.sparkSession, 'rows')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
