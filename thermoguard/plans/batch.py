"""Batch jobs over the sensor tables of one data folder.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; jobs that must write (the labeled table, published messages, routed
outputs) do so into a fresh run folder below the session's checkpoint
directory before returning what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.functions.bands import band_name, location_code
from thermoguard.operators import messages as MSG
from thermoguard.operators import model as M
from thermoguard.operators import stats as S
from thermoguard.operators.metrics import (
    accuracy,
    accuracy_percent,
    classification_report,
    confusion_matrix,
    routed_pairs,
)
from thermoguard.operators.prepare import impute_mean, prepare_readings, with_zscore
from thermoguard.operators.split import assign_split
from thermoguard.sources.csv_files import (
    parse_export_lines,
    read_labeled_csv,
    write_labeled_csv,
)
from thermoguard.sources.storage import replace_table
from thermoguard.sources.tables import (
    EXPORT_LINES,
    LABELED_READINGS,
    LABELED_SCHEMA,
    MESSAGE_SCHEMA,
    MODEL_PARAMS,
    RAW_READINGS,
    ROUTED_MESSAGES,
    read_table,
)
from thermoguard.sources.topics import INPUT_TOPIC, json_object, publish, topic_folder
from thermoguard.workspace import new_run_dir

FEATURE_COLUMNS = ["temp", "out_in", "category", "label"]
SCALER_MODEL = "lr-2026w14-b"
TAGGING_MODEL = "lr-2026w22-c"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_READINGS)


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABELED_READINGS)


# ------------------------------------------------------------ preparation


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw temperature over present values, and how many there are."""
    return S.column_mean(_raw(spark, data_dir))


def temp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and gap counts, mean, deviation after filling and range of temp."""
    return S.temp_profile(_raw(spark, data_dir))


def impute_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw temps with gaps filled by the table-wide mean."""
    return impute_mean(_raw(spark, data_dir)).select("id", "received_at", "temp")


def zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-score of every raw reading, moments taken after mean filling."""
    return with_zscore(_raw(spark, data_dir), out="z").select("id", "received_at", "z")


def label_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly label of every raw reading: normal when z lies in [0, 2]."""
    return prepare_readings(_raw(spark, data_dir)).select("id", "received_at", "label")


def bin_zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band name of every raw reading from its z-score."""
    z = with_zscore(_raw(spark, data_dir), out="z")
    return z.select("id", "received_at", band_name(F.col("z")).alias("band"))


def encode_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band code 0..5 of every raw reading."""
    return prepare_readings(_raw(spark, data_dir)).select("id", "received_at", "category")


def encode_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor/outdoor code of every raw reading: In 0, Out 1, else null."""
    raw = _raw(spark, data_dir)
    return raw.select("id", "received_at", location_code(F.col("out_in")).alias("out_in_code"))


def band_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (band code, label) after preparing the raw readings."""
    return S.band_label_counts(prepare_readings(_raw(spark, data_dir)))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands that occur after preparing the raw readings, by name and code."""
    return S.distinct_categories(prepare_readings(_raw(spark, data_dir)))


def location_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw location values that would fail a fit, with their row counts."""
    return S.location_value_audit(_raw(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five raw readings by id, then arrival time."""
    return S.preview(_raw(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's three features and the label of every labeled row."""
    return _labeled(spark, data_dir).select(*FEATURE_COLUMNS)


def labeled_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled rows failing each consistency check, before a fit."""
    return S.labeled_consistency_check(_labeled(spark, data_dir))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw reading as one JSON object text, nulls kept, out_in keyed out/in."""
    raw = _raw(spark, data_dir)
    return raw.select("id", json_object(raw, rename={"out_in": MSG.LOCATION_KEY}).alias("json"))


def prepare_and_save(spark: SparkSession, raw: DataFrame, target: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """Prepare raw readings, replace the labeled table of ``target`` and publish every row.

    The labeled table is written once, then published from storage, so preparation runs
    once however many consumers follow. Messages key the indoor/outdoor flag as ``out/in``,
    the key the router reads, so the router can score what this job publishes. Later
    jobs find the table with ``read_current(spark, labeled_table(target))``.
    """
    stored = replace_table(prepare_readings(raw), labeled_table(target))
    publish(stored, topic=topic, root=f"{target}/topics", rename={"out_in": MSG.LOCATION_KEY})
    return stored


def labeled_table(target: str) -> str:
    return f"{target.rstrip('/')}/{LABELED_READINGS}"


def prepare_readings_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Raw readings to the labeled table, saved and published to the input topic.

    A ``target`` folder keeps the table by name; each run replaces the one before.
    """
    return prepare_and_save(spark, _raw(spark, data_dir), target or new_run_dir(spark, "prepare_readings"))


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings parsed from the lines of the CSV export files."""
    return parse_export_lines(read_table(spark, data_dir, EXPORT_LINES))


def prepare_csv_exports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """CSV export files to the labeled table, saved and published (see ``prepare_readings_job``)."""
    path = f"{new_run_dir(spark, 'prepare_csv_exports')}/raw_readings"
    parsed = csv_scan_raw(spark, data_dir)
    parsed.write.parquet(path)  # the moments and the preparation both read it
    raw = spark.read.schema(parsed.schema).parquet(path)
    return prepare_and_save(spark, raw, target or new_run_dir(spark, "prepare_csv_exports"))


def csv_sink_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labeled table written as CSV with a header, read back."""
    path = f"{new_run_dir(spark, 'csv_sink_labeled')}/labeled_csv"
    write_labeled_csv(_labeled(spark, data_dir), path)
    return read_labeled_csv(spark, path)


def csv_scan_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved labeled CSV read as training data with its fixed schema."""
    return csv_sink_labeled(spark, data_dir).select(*[f.name for f in LABELED_SCHEMA.fields])


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labeled row published as one JSON message on the input topic."""
    root = f"{new_run_dir(spark, 'topic_publish')}/topics"
    publish(_labeled(spark, data_dir), topic=INPUT_TOPIC, root=root, rename={"out_in": MSG.LOCATION_KEY})
    stored = spark.read.schema(MESSAGE_SCHEMA).parquet(topic_folder(root, INPUT_TOPIC))
    return stored.select("topic", F.col("payload").cast("string").alias("value"))


# ------------------------------------------------------------------ model


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center and population deviation of each model feature."""
    return M.scaler_fit(_labeled(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the labeled table."""
    return M.class_weights(_labeled(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded, exactly sized 80/20 split of the labeled table."""
    return assign_split(_labeled(spark, data_dir)).select("id", "label", "split")


def serving_model(spark: SparkSession, data_dir: str) -> M.LinearModel:
    return M.fit_logistic(_labeled(spark, data_dir))


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the balanced logistic regression fitted on all labeled rows."""
    return serving_model(spark, data_dir).to_frame(spark).select("term", "coefficient")


def serving_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler and classifier of the serving model, one row per term."""
    return serving_model(spark, data_dir).to_frame(spark)


def _frozen(spark: SparkSession, data_dir: str, model_id: str | None = None) -> list[M.LinearModel]:
    return M.frozen_models(read_table(spark, data_dir, MODEL_PARAMS), model_id)


def scaler_apply(spark: SparkSession, data_dir: str, model_id: str = SCALER_MODEL) -> DataFrame:
    """The labeled features standardised with a frozen model's scaler."""
    return M.scaler_apply(_labeled(spark, data_dir), _frozen(spark, data_dir, model_id)[0])


def logreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each frozen model's class for every labeled row."""
    return M.predict_with_models(_labeled(spark, data_dir), _frozen(spark, data_dir))


def tag_prediction(spark: SparkSession, data_dir: str, model_id: str = TAGGING_MODEL) -> DataFrame:
    """Every labeled row tagged Normal or Anomalik by a frozen model."""
    labeled = _labeled(spark, data_dir)
    model = _frozen(spark, data_dir, model_id)[0]
    predicted = model.predict(M.table_features(labeled))
    return labeled.select("id", "label", M.prediction_text(predicted).alias("prediction"))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labeled rows each frozen model classifies correctly."""
    return M.accuracy_by_model(_labeled(spark, data_dir), _frozen(spark, data_dir))


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of received_at and frozen model, how often its verdict differs
    from the label: shows when a served model stops matching the labeling rule."""
    labeled = _labeled(spark, data_dir)
    week = F.to_date(F.date_trunc("week", F.col("received_at")))
    return M.disagreement_by_model(labeled, _frozen(spark, data_dir), {"week_start": week})


def room_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: labeled rows, anomalous rows and their share."""
    return S.room_anomaly_rate(_labeled(spark, data_dir))


def batch_route_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled rows scored by the serving model and written to two outputs."""
    labeled = _labeled(spark, data_dir)
    model = M.fit_logistic(labeled)
    predicted = model.predict(M.table_features(labeled))
    scored = labeled.select(
        "id",
        "temp",
        "out_in",
        "category",
        "label",
        M.prediction_text(predicted).alias("prediction"),
        M.route_of(predicted).alias("route"),
    )
    out = f"{new_run_dir(spark, 'batch_route_labeled')}/routes"
    scored.write.mode("overwrite").partitionBy("route").parquet(out)
    return spark.read.parquet(out).select(*scored.columns)


# -------------------------------------------------------------- metrics


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return routed_pairs(read_table(spark, data_dir, ROUTED_MESSAGES))


def accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of routed messages whose prediction matches their label."""
    return accuracy(_routed(spark, data_dir))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed messages by actual label and predicted class, four cells."""
    return confusion_matrix(_routed(spark, data_dir))


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of routed messages."""
    return classification_report(_routed(spark, data_dir))


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of routed messages as a percentage with two decimals."""
    return accuracy_percent(_routed(spark, data_dir))


# Reference SQL (DuckDB) for the projection of the model inputs.
SELECT_FEATURES_SQL = "SELECT temp, out_in, category, label FROM labeled_readings"
