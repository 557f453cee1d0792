"""Running streaming queries into tables that survive restarts.

Append-only results go to a Parquet file sink: its commit log (``_spark_metadata``)
together with the query checkpoint makes the output exactly-once, so a query
restarted on the same checkpoint neither repeats nor skips messages, and a
reader of the folder sees only committed files. Running aggregates keep their
state in the checkpoint and rewrite the whole small result after each
micro-batch.

``trigger='available'`` processes everything present and stops, which is how a
job catches up on a topic; ``trigger='continuous-ish'`` style long runs use a
processing-time interval instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from thermoguard.workspace import new_run_dir


@dataclass(frozen=True)
class StreamPaths:
    """Output folder and checkpoint folder of one streaming job."""

    output: str
    checkpoint: str

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> "StreamPaths":
        run = new_run_dir(spark, job)
        return StreamPaths(f"{run}/output", f"{run}/checkpoint")


def _trigger(writer, trigger: str | None):
    if trigger in (None, "available"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_append(
    stream: DataFrame,
    paths: StreamPaths,
    partition_by: list[str] | None = None,
    trigger: str | None = "available",
    name: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch of ``stream`` to a Parquet folder, exactly once."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start(paths.output)


def start_batches(
    stream: DataFrame, checkpoint: str, take: Callable[[DataFrame, str], None], trigger: str | None = "available"
) -> StreamingQuery:
    """Hand each micro-batch to ``take`` with its name.

    A micro-batch that was lost on the way comes again under the same name, so ``take``
    should add its results with ``append_once``.
    """

    def named(batch: DataFrame, batch_id: int) -> None:
        take(batch, f"{batch_id:09d}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(named)
    return _trigger(writer, trigger).start()


def start_running_total(
    stream: DataFrame,
    paths: StreamPaths,
    trigger: str | None = "available",
) -> StreamingQuery:
    """Keep a streaming aggregate's full result in a Parquet folder.

    The aggregate runs in complete mode with its state in the checkpoint; after
    every micro-batch the (small) result replaces the folder's contents. A batch
    that is re-run after a failure writes the same result again.
    """

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.output)

    writer = (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write_batch)
    )
    return _trigger(writer, trigger).start()


def drain(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger; raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def read_output(spark: SparkSession, paths: StreamPaths, schema: StructType) -> DataFrame:
    """The committed contents of a streaming job's output folder, which may hold no rows yet."""
    return spark.read.schema(schema).parquet(paths.output)
