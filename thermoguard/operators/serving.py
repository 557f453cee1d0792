"""Fitted models kept for serving, so that a restarted router judges as before.

A stored model never changes. A new process loads it instead of fitting again, even if
the training table has other rows by then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.operators.model import LinearModel, ModelError, fit_logistic, frozen_model
from thermoguard.sources.storage import Folder, store_once


def load_model(spark: SparkSession, path: str) -> LinearModel | None:
    """The model stored at ``path``, or None."""
    if not Folder(spark, path).exists():
        return None
    return frozen_model(spark.read.parquet(path), path.rpartition("/")[2])


def stored_model(spark: SparkSession, path: str, fit: Callable[[], LinearModel]) -> LinearModel:
    """The model stored at ``path``; if there is none, ``fit`` gives it and it is stored."""
    model = load_model(spark, path)
    if model is None:
        store_once(fit().to_frame(spark).withColumn("model_id", F.lit(path.rpartition("/")[2])).coalesce(1), path)
        model = load_model(spark, path)
    return model


def first_month(labeled: DataFrame) -> dt.date:
    """The earliest month that begins after rows of both labels were received."""
    firsts = labeled.where(F.col("label").isin(0, 1)).groupBy("label").agg(F.min("received_at").alias("at")).collect()
    if len(firsts) < 2:
        raise ModelError("cannot fit: the label column holds one class only")
    return month_after(max(r["at"] for r in firsts))


def month_after(day: dt.date) -> dt.date:
    return dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)


def monthly_models(labeled: DataFrame, months: list[dt.date], folder: str) -> dict[dt.date, LinearModel]:
    """For each month the model fitted on what was received before it began.

    Models are stored in ``folder`` by month, and only fitted if they aren't there.
    """
    spark = labeled.sparkSession

    def fit(month: dt.date) -> Callable[[], LinearModel]:
        return lambda: fit_logistic(labeled.where(F.col("received_at") < F.lit(month).cast("timestamp_ntz")))

    return {month: stored_model(spark, f"{folder}/{month:%Y-%m}", fit(month)) for month in months}


@dataclass(frozen=True)
class MonthlyModel:
    """Judges each row with the model of its month, which is in the column ``month``."""

    models: dict[dt.date, LinearModel]
    month: str

    def predict(self, features: dict[str, Column]) -> Column:
        predicted = F.lit(None).cast("int")
        for own, model in self.models.items():
            predicted = F.when(F.col(self.month) == F.lit(own), model.predict(features)).otherwise(predicted)
        return predicted
