"""Where jobs keep their outputs and streaming checkpoints.

Every run takes a fresh folder below the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster must be shared storage that all
executors and the driver can reach. Nothing is ever deleted: each run writes to
a new, uniquely named folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory named by the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` that no earlier run has used."""
    return f"{checkpoint_root(spark)}/thermoguard/{job}/{uuid.uuid4().hex}"
