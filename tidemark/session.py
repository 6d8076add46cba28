"""Session settings and the shared work folder.

Staging areas, quarantines, checkpoints and new target snapshots live under
the folder the cluster names in ``spark.checkpoint.dir``: it is shared by all
executors, so a lost executor never takes staged data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock, adaptive execution with skew
# handling, and timestamps without zone (the sources carry none).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs expect (all are session-scoped)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def _checkpoint_dir(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set: staged data written to a machine-local
    folder would be lost with the executor that wrote it, so this raises.
    A local-mode session without one (a laptop, a test) gets a fresh scratch
    folder as its checkpoint directory.
    """
    root = _checkpoint_dir(spark)
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = _checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's staging, quarantine and snapshots."""
    return f"{shared_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"
