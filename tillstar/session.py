"""Session set-up and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tillstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    On a cluster this must be set (it is where checkpoints, run outputs and
    stream state live). Only a local-mode session without it gets a fresh
    folder of its own, so tests and local runs work out of the box.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tillstar-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; an unreachable store raises an error."""
    jvm = spark.sparkContext._jvm
    location = jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def env_setting(name: str, default: str | None = None) -> str | None:
    """Read a setting from the environment."""
    value = os.environ.get(name)
    return value if value not in (None, "") else default


def store_small(df):
    """Write a small table to the shared folder and read it back.

    Unlike a checkpoint's, its size is known when later joins are planned, so
    they needn't move the other side.
    """
    path = fresh_subdir(df.sparkSession, "small_tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Compute a DataFrame once into the shared checkpoint folder and cut its lineage.

    Later reads (and a recomputation after a lost executor) start from the
    checkpoint instead of re-running the plan that produced it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
