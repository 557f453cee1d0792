"""Intermediate tables in the shared checkpoint folder, and table reading.

A stored table cuts the lineage: when an executor is lost, later steps read the
files again instead of repeating the work that made them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from thermoguard.workspace import new_run_dir

# Bytes that Spark hands to Python at once. By default it counts rows alone, and whole
# documents may be long: that many would fill a small executor.
BYTES_PER_BATCH = 1024 * 1024
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint directory and read it back."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound by bytes what Python gets at once in the jobs that run inside; the session's setting then returns."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BYTES_PER_BATCH))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)
