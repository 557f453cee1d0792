"""Message topics: JSON encoding, publishing and subscribing.

A topic is a log of messages ``(msg_offset, topic, partition_id, sent_at,
payload)``. It is carried by Kafka when a broker address is given, or else by a
folder of Parquet segments that producers append to and streaming readers
follow with the file source; its commit log makes restarts exactly-once.

Rows are encoded as one JSON object each: every column becomes a key, nulls are
written as null rather than left out, and timestamps are ISO-8601 text with six
fractional digits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermoguard.sources.storage import append_once, finish_batches
from thermoguard.sources.tables import MESSAGE_SCHEMA, table_path

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": JSON_TIMESTAMP_FORMAT,
    "timestampFormat": JSON_TIMESTAMP_FORMAT,
}

INPUT_TOPIC = "iot_topic"

# Most topic-folder files, or Kafka offsets, one micro-batch reads. Catching up
# on a long topic then runs as several committed micro-batches instead of one,
# so a restarted query redoes at most one bounded batch.
FILES_PER_BATCH = 1000
OFFSETS_PER_BATCH = 50_000_000


def json_object(df: DataFrame, rename: dict[str, str] | None = None) -> Column:
    """One JSON object text per row holding every column of ``df``.

    ``rename`` maps column names to the keys they take in the object. JSON has no
    NaN; it is written as null.
    """
    rename = rename or {}
    values = {c: F.nanvl(F.col(f"`{c}`"), F.lit(None)) if t in ("double", "float") else F.col(f"`{c}`") for c, t in df.dtypes}
    fields = [value.alias(rename.get(c, c)) for c, value in values.items()]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def as_messages(df: DataFrame, topic: str = INPUT_TOPIC, rename: dict[str, str] | None = None) -> DataFrame:
    """``(topic, value)`` records, one per row, without a message key."""
    return df.select(F.lit(topic).alias("topic"), json_object(df, rename).alias("value"))


def topic_folder(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/{topic}"


def publish(
    df: DataFrame,
    topic: str = INPUT_TOPIC,
    root: str | None = None,
    servers: str | None = None,
    rename: dict[str, str] | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Publish every row of ``df`` as one JSON message on ``topic``.

    A topic folder takes each ``batch`` once: if a publication was lost on the way, the
    same call again adds what is missing and no message twice. Without a name every call
    is a batch of its own. Kafka has no such memory and gets the messages again.

    With ``servers`` the messages go to Kafka, which assigns partitions and
    offsets; otherwise they are appended to the topic's folder under ``root``
    as full message records (see ``append_messages``), so ``subscribe`` can
    follow the folder. Returns the ``(topic, value)`` records.
    """
    msgs = as_messages(df, topic, rename)
    if servers:
        (
            msgs.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
    elif root:
        append_messages(msgs, topic_folder(root, topic), batch)
    else:
        raise ValueError("publish needs a Kafka address or a topic folder")
    return msgs


def next_offset(spark: SparkSession, folder: str) -> int:
    """One past the highest offset in a topic folder, or 0 for a new topic.

    Only the offset column is read; the answer is one row.
    """
    if not is_folder(spark, folder):
        return 0
    top = spark.read.schema(MESSAGE_SCHEMA).parquet(folder).agg(F.max("msg_offset")).first()[0]
    return 0 if top is None else int(top) + 1


def append_messages(msgs: DataFrame, folder: str, batch: str | None = None) -> None:
    """Append ``(topic, value)`` records to a topic folder as message records, each batch once.

    Offsets are unique and increase from one append to the next: each starts
    past the folder's highest offset and adds Spark's per-partition row ids,
    so no task has to count rows of another. The partition is the writing
    task's, the send time is the moment of the append, and the payload is the
    value's UTF-8 bytes. One writer per folder at a time.
    """
    finish_batches(msgs.sparkSession, folder)  # their offsets are taken
    base = next_offset(msgs.sparkSession, folder)
    records = msgs.select(
        (F.lit(base).cast("long") + F.monotonically_increasing_id()).alias("msg_offset"),
        F.col("topic"),
        F.spark_partition_id().alias("partition_id"),
        F.localtimestamp().alias("sent_at"),
        F.col("value").cast("binary").alias("payload"),
    )
    append_once(records, folder, batch or uuid.uuid4().hex)


def append_segment(messages: DataFrame, folder: str) -> None:
    """Append message records (MESSAGE_SCHEMA columns) to a topic folder."""
    messages.select(*[f.name for f in MESSAGE_SCHEMA.fields]).write.mode("append").parquet(folder)


def subscribe(
    spark: SparkSession,
    folder: str | None = None,
    topic: str = INPUT_TOPIC,
    servers: str | None = None,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    path_glob: str | None = None,
    schema: StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """An unbounded stream of the messages of a topic, from the earliest offset.

    Kafka records are renamed to the message columns. A folder is followed with
    the file source: every segment present at the start and every one appended
    later is read once, in the order the files appear.
    """
    if servers:
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("maxOffsetsPerTrigger", OFFSETS_PER_BATCH)
            .load()
        )
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("topic"),
            F.col("partition").alias("partition_id"),
            F.col("timestamp").cast("timestamp_ntz").alias("sent_at"),
            F.col("value").alias("payload"),
        )
    if folder is None:
        raise ValueError("subscribe needs a Kafka address or a topic folder")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    schema: StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """Follow one table of a data folder, by default one of messages, as a stream.

    A table stored as a folder of Parquet parts is followed as that folder; a
    table stored as one file is picked out of the data folder by its name.
    """
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return subscribe(spark, path, max_files_per_trigger=max_files_per_trigger, schema=schema)
    folder, file_name = path.rsplit("/", 1)
    return subscribe(spark, folder, path_glob=file_name, max_files_per_trigger=max_files_per_trigger, schema=schema)


def message_lines(messages: DataFrame) -> DataFrame:
    """Offset, partition, send time and the payload decoded as UTF-8 text."""
    return messages.select(
        "msg_offset", "partition_id", "sent_at", F.col("payload").cast("string").alias("value")
    )
