"""Schemas of the sensor tables and readers for their Parquet form.

Each table lives in one Parquet file or folder named after it inside a data
folder. Readers pass explicit schemas where the jobs depend on exact types, so a
file with drifted types fails at read time instead of producing wrong results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_READINGS = "raw_readings"
EXPORT_LINES = "export_lines"
LABELED_READINGS = "labeled_readings"
TOPIC_MESSAGES = "topic_messages"
ROUTED_MESSAGES = "routed_messages"
MODEL_PARAMS = "model_params"
ROUTER_COMMITS = "router_commits"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("room_id", T.StringType()),
        T.StructField("noted_date", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("out_in", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

LABELED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("label", T.IntegerType()),
        T.StructField("category", T.IntegerType()),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Messages on a topic, in the shape of a Kafka record without its key.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

MODEL_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)

ROUTER_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("commit_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    RAW_READINGS: RAW_SCHEMA,
    EXPORT_LINES: EXPORT_LINES_SCHEMA,
    LABELED_READINGS: LABELED_SCHEMA,
    TOPIC_MESSAGES: MESSAGE_SCHEMA,
    ROUTED_MESSAGES: MESSAGE_SCHEMA,
    MODEL_PARAMS: MODEL_PARAMS_SCHEMA,
    ROUTER_COMMITS: ROUTER_COMMITS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one sensor table from ``data_dir`` with its declared column types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
