"""Jobs that follow their input and keep results up to date, micro-batch by micro-batch.

Every job stores what it needs to go on, so its next run, in any process, takes only what
is new. The results of a micro-batch are added once, also when it is repeated after a crash.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.functions.payload import payload_map, variant_string
from thermoguard.operators import intervals as I
from thermoguard.operators import messages as MSG
from thermoguard.operators import model as M
from thermoguard.operators import quantiles as Q
from thermoguard.operators.arrivals import RunningTotals, file_totals, prepared_rows
from thermoguard.operators.serving import MonthlyModel, first_month, monthly_models
from thermoguard.sources.csv_files import export_texts
from thermoguard.sources.storage import Folder, append_once, was_added
from thermoguard.sources.tables import (
    EXPORT_LINES,
    EXPORT_LINES_SCHEMA,
    LABELED_READINGS,
    MODEL_PARAMS,
    RAW_READINGS,
    ROUTED_MESSAGES,
    TOPIC_MESSAGES,
    read_table,
)
from thermoguard.sources.topics import INPUT_TOPIC, publish, table_stream
from thermoguard.streaming.runner import StreamPaths, drain, read_output, start_append, start_batches
from thermoguard.workspace import new_run_dir

REPAIR_MODEL = "lr-2026w22-c"
SIX_HOURS_US = 6 * 3600 * 1_000_000
LOCATION_NAME = {"out_in": MSG.LOCATION_KEY}


# ------------------------------------------------------------ monthly models


def serve_monthly_models(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Route each message of the input topic with the model of the month it was sent in.

    A month's model is fitted on the rows received before it began, when its first message
    comes; it is stored beside the checkpoint and never fitted again. Messages from before
    the first possible model are judged by that one. The outputs are the ``route=`` folders
    of one table.
    """
    paths = paths or StreamPaths.fresh(spark, "serve_monthly_models")
    models = f"{paths.checkpoint}_models"
    labeled = read_table(spark, data_dir, LABELED_READINGS)
    stored = [n for n in Folder(spark, models).names() if not n.startswith("_")]
    if stored:
        first = dt.datetime.strptime(stored[0], "%Y-%m").date()
    else:
        first = first_month(labeled)
        monthly_models(labeled, [first], models)

    def route(batch: DataFrame, name: str) -> None:
        month = F.greatest(F.trunc("sent_at", "month"), F.lit(first))
        # One row for each calendar month.
        months = [r["month"] for r in batch.select(month.alias("month")).distinct().orderBy("month").collect()]
        model = MonthlyModel(monthly_models(labeled, months, models), "model_month")
        routed = MSG.routed(batch.withColumn("model_month", month), model, ("model_month",))
        known = F.when(F.col("reason").isNull(), F.col("model_month"))
        append_once(routed.withColumn("model_month", known), paths.output, name, ["route"])

    drain(start_batches(table_stream(spark, data_dir, TOPIC_MESSAGES), paths.checkpoint, route))
    schema = "msg_offset long, model_month date, route string, reason string, prediction string"
    return spark.read.schema(schema).parquet(paths.output).select("msg_offset", "model_month", "route", "reason", "prediction")


# ------------------------------------------------------------ arriving exports


def prepare_delivery(lines: DataFrame, name: str, run: str) -> None:
    """Prepare the CSV files of one delivery and publish their rows, once for each ``name``.

    ``lines`` has file_name, line_no and line. Files count in the order of their names,
    after those of earlier deliveries. ``run`` keeps the moments, the labeled table and the
    topic; names of deliveries have to grow.
    """
    spark = lines.sparkSession
    totals, labeled = f"{run}/totals", f"{run}/{LABELED_READINGS}"
    if not was_added(spark, totals, name):
        before = RunningTotals()
        if Folder(spark, totals).exists():
            last = spark.read.parquet(totals).orderBy(F.desc("delivery")).drop("delivery").first()
            before = RunningTotals(**last.asDict()) if last else before
        texts = export_texts(lines, keep=("file_name",))
        parsed = f"{new_run_dir(spark, 'parsed_exports')}/rows"
        texts.write.parquet(parsed)  # the moments and the preparation both read it
        rows = spark.read.schema(texts.schema).parquet(parsed)
        running, after = file_totals(rows, before)
        append_once(prepared_rows(rows, running, after.center).withColumn("delivery", F.lit(name)), labeled, name)
        # The totals come last: while they are missing, the delivery counts as not prepared.
        append_once(after.to_frame(spark).withColumn("delivery", F.lit(name)), totals, name)
    own = spark.read.parquet(labeled).where(F.col("delivery") == name).drop("delivery")
    publish(own, topic=INPUT_TOPIC, root=f"{run}/topics", rename=LOCATION_NAME, batch=name)


def prepare_arriving_exports(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Follow the exported CSV files: prepare each new one with the moments of all so far.

    With the ``run`` folder of an earlier run only files that came since are read.
    """
    run = run or new_run_dir(spark, "prepare_arriving_exports")
    lines = table_stream(spark, data_dir, EXPORT_LINES, schema=EXPORT_LINES_SCHEMA)
    drain(start_batches(lines, f"{run}/checkpoint", lambda batch, name: prepare_delivery(batch, name, run)))
    schema = "file_name string, id string, room_id string, noted_date string, temp double, out_in string, label int, category int"
    return spark.read.schema(schema).parquet(f"{run}/{LABELED_READINGS}")


# ------------------------------------------------------------ rejects


def replay_rejects(
    spark: SparkSession, data_dir: str, model_id: str = REPAIR_MODEL, paths: StreamPaths | None = None
) -> DataFrame:
    """Repair the messages that the router rejects, and route each one once.

    Offsets that were replayed are kept in the state of the query, so with the ``paths`` of
    an earlier run a reject that comes again is left out. What can't be repaired stays a
    reject with its reason.
    """
    paths = paths or StreamPaths.fresh(spark, "replay_rejects")
    model = M.frozen_model(read_table(spark, data_dir, MODEL_PARAMS), model_id)
    rejects = MSG.repaired(table_stream(spark, data_dir, TOPIC_MESSAGES)).dropDuplicates(["msg_offset"])
    routed = MSG.routed(rejects, model)
    drain(start_append(routed, paths, ["route"]))
    return read_output(spark, paths, routed.schema).drop("payload")


# ------------------------------------------------------------ incidents


def follow_incidents(messages: DataFrame, name: str, log: str, gap_us: int = SIX_HOURS_US) -> None:
    """Add to ``log`` what the anomalies among ``messages`` change in the incidents of their rooms.

    Late messages may extend an incident or join two: the old ones are then taken back.
    """
    spark = messages.sparkSession
    if was_added(spark, log, name):
        return
    room = variant_string(payload_map(F.col("payload"))["room_id"])
    anomalies = messages.where(F.col("topic") == MSG.ANOMALY_ROUTE).select(room.alias("room_id"), "sent_at").where("room_id IS NOT NULL")
    path = f"{new_run_dir(spark, 'incidents')}/parts"
    I.folded(anomalies, "sent_at", gap_us).write.parquet(path)
    append_once(I.incident_changes(read_incidents(spark, log), spark.read.parquet(path), gap_us), log, name)


def read_incidents(spark: SparkSession, log: str, ended_before: dt.datetime | None = None) -> DataFrame:
    """The incidents that stand now; with ``ended_before`` only those whose last anomaly is older."""
    schema = "room_id string, started_at timestamp_ntz, ended_at timestamp_ntz, n long, change int"
    if not Folder(spark, log).exists():
        return I.current_incidents(spark.createDataFrame([], schema))
    incidents = I.current_incidents(spark.read.schema(schema).parquet(log))
    return incidents if ended_before is None else incidents.where(F.col("ended_at") < F.lit(ended_before).cast("timestamp_ntz"))


def live_incidents(spark: SparkSession, data_dir: str, gap_us: int = SIX_HOURS_US, paths: StreamPaths | None = None) -> DataFrame:
    """Per room, anomalies on the routed topic that follow one another without a gap of six hours."""
    paths = paths or StreamPaths.fresh(spark, "live_incidents")
    stream = table_stream(spark, data_dir, ROUTED_MESSAGES)
    drain(start_batches(stream, paths.checkpoint, lambda batch, name: follow_incidents(batch, name, paths.output, gap_us)))
    return read_incidents(spark, paths.output)


# ------------------------------------------------------------ percentiles


def room_temp_quantiles(spark: SparkSession, data_dir: str, store: str | None = None, delivery: str = "0") -> DataFrame:
    """Low, middle and high temperatures per room, week and month, from stored summaries.

    With the ``store`` of earlier runs, the readings of ``data_dir`` are one more
    ``delivery``, which is added once; old readings aren't read again.
    """
    store = store or f"{new_run_dir(spark, 'room_temp_quantiles')}/summaries"
    append_once(Q.summaries(read_table(spark, data_dir, RAW_READINGS)), store, delivery)
    return Q.percentiles(spark.read.parquet(store))
