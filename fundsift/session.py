"""Session helpers: a local session for development and the job scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "fundsift") -> SparkSession:
    """A local-mode session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints: the session's checkpoint dir.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  A local-mode session
    without one gets a fresh temporary folder, which is then also used for checkpoints.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fundsift jobs")
    folder = tempfile.mkdtemp(prefix="fundsift-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored under the scratch root and read back, so that it isn't worked out again.

    It is stored as Parquet, which takes a fraction of the disk that Spark's own checkpoints do.
    """
    path = work_dir(df.sparkSession, "checkpoint")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
