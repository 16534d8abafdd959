"""Spark session settings for the reconciliation jobs and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Adaptive execution re-plans joins from runtime sizes (broadcasting a side
# only when its measured size is small), coalesces small shuffle partitions
# and splits skewed join partitions, such as the lines of one bulk payment run.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "claimrecon", **conf: str) -> SparkSession:
    """A session with the job's defaults; ``conf`` overrides or extends them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_folder(spark: SparkSession) -> str:
    """The shared folder for stage tables and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder, which is then also
    registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="claimrecon-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_root(spark: SparkSession) -> str:
    """Where runs keep what a later session resumes from.

    Spark's own checkpoint folder is new in every session, so this is the
    configured shared folder itself, where there is one.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else work_folder(spark)


def stage_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared work folder and continue from the copy.

    Used at stage boundaries that later steps read several times: it bounds
    the plan each later step has to analyse, lets a lost executor's work be
    recomputed from the copy instead of from the raw extracts, and lets later
    steps read only the columns and rows that they use.  No one else reads it,
    so it is packed tighter than published tables.
    """
    spark = df.sparkSession
    path = f"{work_folder(spark)}/stages/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
