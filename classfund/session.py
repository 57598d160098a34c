"""Session settings the jobs are written for, and the shared work folder.

Jobs that write (snapshots, appends, stream checkpoints, saved models) put
their output under the folder the cluster names in ``spark.checkpoint.dir``,
which must be a shared file system on a cluster. Each run takes a fresh,
uniquely named subfolder, so nothing earlier is ever overwritten.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Adaptive execution re-plans joins and partition counts from real shuffle
# sizes and splits skewed join partitions; ANSI mode makes bad casts fail
# loudly, so the jobs use try_cast / try_divide where input may be dirty.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files once the DataFrames using them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "classfund",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must be set to shared storage. Only
    a local-mode session without that setting gets a fresh folder on this
    machine, which then also becomes its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="classfund-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: register the shared work folder if none is set.

    A remote (Spark Connect) session has no local SparkContext; there the
    server's ``spark.checkpoint.dir`` setting applies.
    """
    try:
        context = spark.sparkContext
    except Exception:
        return
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{work_root(spark)}/checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Used for inputs that iterative work reads many times (model training
    rows, k-means tuples). Unlike ``cache()``, the result keeps the partition
    count adaptive execution chose, survives the loss of an executor without
    recomputing, and cuts the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder path under the work root (not yet created)."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
