"""Spark session settings and the shared folder for checkpoints and job output.

The settings favour large clusters: adaptive query execution re-plans joins at
run time (broadcasting a side only once its measured size is under the
threshold, splitting skewed shuffle partitions), and the session time zone is
pinned so that dates never shift between machines.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings every session of this library should carry.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of derived tables that are no longer referenced are
    # removed by Spark itself; it only touches files this application wrote.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Checkpointed panels are large at scale; compress them with the I/O codec.
    "spark.checkpoint.compress": "true",
}


def build_session(master: str | None = None, app_name: str = "marketshock",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings.

    On a cluster leave ``master`` unset so that ``spark-submit`` decides it, and
    size ``shuffle_partitions`` to the data (about 128 MB of shuffle data per
    partition); AQE coalesces partitions that turn out smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor (HDFS, S3, a shared mount).
    When the setting is absent and the session runs in local mode, a fresh
    folder is made and registered, so tests and laptop runs work unchanged.
    On a cluster an absent setting is an error: a machine-local folder would
    lose data when an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage")
    root = tempfile.mkdtemp(prefix="marketshock-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a job reads the same derived table several times (a label check,
    level discovery and the final projection); the checkpoint lives in the
    shared checkpoint folder, so a lost executor does not force a recompute of
    the whole study.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
