"""Hold-out evaluation of the anomaly classifier.

The labeled table is checked (every location value must be In or Out and every
feature usable), split 80/20 with a seeded exact cut, and the class-balanced
classifier with its scaler is fitted on the training side only. Every row is
then predicted and the predictions are written once, so that the accuracy,
confusion matrix, classification report and learning curve all read the stored
table instead of re-running the split and the fit.

Each "epoch" of the learning curve refits the same model on the same rows, so
the ten points are equal; the curve is produced from one fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.functions.percent import percent_text
from thermoguard.operators import model as M
from thermoguard.operators.metrics import (
    COUNT_COLUMNS,
    accuracy_of_counts,
    confusion_of_counts,
    pair_count_aggs,
    report_of_counts,
)
from thermoguard.operators.split import assign_split
from thermoguard.sources.tables import LABELED_READINGS, read_table
from thermoguard.workspace import new_run_dir

EPOCHS = 10
TEST_FRACTION = "0.2"
SEED = 42


def check_fit_input(labeled: DataFrame) -> None:
    """Fail, naming the counts, if a row cannot be used for fitting."""
    m = M.fit_moments(labeled).collect()[0]
    problems = []
    if m["n_bad_location"]:
        problems.append(f"{m['n_bad_location']} rows have an out_in value other than In or Out")
    if m["n_missing"]:
        problems.append(f"{m['n_missing']} rows have a missing or non-finite feature or label")
    if problems:
        raise M.ModelError("cannot fit: " + "; ".join(problems))


@dataclass(frozen=True)
class Holdout:
    """The hold-out model, the stored predictions of every labeled row, and
    the pair counts of each side of the split.

    The counts come from one aggregation of the stored predictions, taken when
    the hold-out is evaluated: twelve numbers, whatever the table size. Every
    metric table is built from them, so reports that combine several metrics
    do not read the predictions again.
    """

    model: M.LinearModel
    predictions: DataFrame
    totals: dict[str, int]
    folder: str

    def counts(self) -> DataFrame:
        """One row: the six pair counts of each side, suffixed _train and _test."""
        spark = self.predictions.sparkSession
        return spark.range(1).select(*[F.lit(v).cast("long").alias(k) for k, v in self.totals.items()])

    def side_counts(self) -> DataFrame:
        """The counts as two rows, one per side of the split."""
        sides = [
            F.struct(F.lit(side).alias("split"), *[F.col(f"{c}_{side}").alias(c) for c in COUNT_COLUMNS])
            for side in ("train", "test")
        ]
        return self.counts().select(F.inline(F.array(*sides)))

    def test_counts(self) -> DataFrame:
        return self.counts().select(*[F.col(f"{c}_test").alias(c) for c in COUNT_COLUMNS])

    def accuracy(self) -> DataFrame:
        """Accuracy per side, with its percent text."""
        acc = accuracy_of_counts(self.side_counts(), ["split"])
        return acc.withColumn("accuracy_text", percent_text(F.col("accuracy")))

    def confusion(self) -> DataFrame:
        return confusion_of_counts(self.test_counts())

    def report(self) -> DataFrame:
        return report_of_counts(self.test_counts())

    def curve(self, epochs: int = EPOCHS) -> DataFrame:
        """Train and test accuracy for epochs 1..``epochs``."""
        acc = accuracy_of_counts(self.side_counts(), ["split"])
        wide = acc.agg(
            F.max(F.when(F.col("split") == "train", F.col("accuracy"))).alias("train_accuracy"),
            F.max(F.when(F.col("split") == "test", F.col("accuracy"))).alias("test_accuracy"),
        )
        return wide.select(
            F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"), "train_accuracy", "test_accuracy"
        )

    def write_reports(self) -> None:
        """Store the accuracies, confusion matrix, class report and learning curve beside the predictions."""
        for name in ("accuracy", "confusion", "report", "curve"):
            getattr(self, name)().coalesce(1).write.parquet(f"{self.folder}/{name}")


def evaluate(spark: SparkSession, labeled: DataFrame, job: str = "evaluate_holdout") -> Holdout:
    """Split, fit on the training side, predict every row and store the result."""
    check_fit_input(labeled)
    split = assign_split(labeled, TEST_FRACTION, SEED)
    model = M.fit_logistic(split.where(F.col("split") == "train"), model_id="holdout")
    predicted = model.predict(M.table_features(split))
    out = split.select("id", "temp", "out_in", "category", "label", "split", predicted.alias("predicted"))
    folder = new_run_dir(spark, job)
    path = f"{folder}/predictions"
    out.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return Holdout(model, stored, side_totals(stored), folder)


def side_totals(predictions: DataFrame) -> dict[str, int]:
    """The six pair counts of each side of the split, in one aggregation."""
    side = F.col("split")
    pairs = predictions.select("split", F.col("label").alias("actual"), "predicted")
    row = pairs.agg(
        *pair_count_aggs(side == "train", "_train"), *pair_count_aggs(side == "test", "_test")
    ).first()
    return {k: int(v or 0) for k, v in row.asDict().items()}


def _holdout(spark: SparkSession, data_dir: str, job: str) -> Holdout:
    return evaluate(spark, read_table(spark, data_dir, LABELED_READINGS), job)


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labeled row with its side of the split and the hold-out prediction.

    The reports on them are stored in the same run folder.
    """
    holdout = _holdout(spark, data_dir, "evaluate_holdout")
    holdout.write_reports()
    return holdout.predictions


def holdout_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler and weights of the model fitted on the training side only."""
    labeled = read_table(spark, data_dir, LABELED_READINGS)
    check_fit_input(labeled)
    split = assign_split(labeled, TEST_FRACTION, SEED)
    model = M.fit_logistic(split.where(F.col("split") == "train"), model_id="holdout")
    return model.to_frame(spark)


def accuracy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test accuracy per epoch, the data of the learning-curve chart."""
    return _holdout(spark, data_dir, "accuracy_curve").curve()


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy, test confusion cells and per-class report in one table.

    Columns: section (accuracy, confusion or report), row, metric, value and
    text (the percent text of an accuracy).
    """
    h = _holdout(spark, data_dir, "holdout_report")
    acc = h.accuracy().select(
        F.lit("accuracy").alias("section"),
        F.col("split").alias("row"),
        F.lit("accuracy").alias("metric"),
        F.col("accuracy").alias("value"),
        F.col("accuracy_text").alias("text"),
    )
    cells = h.confusion().select(
        F.lit("confusion").alias("section"),
        F.concat(F.lit("actual "), F.col("actual").cast("string")).alias("row"),
        F.concat(F.lit("predicted "), F.col("predicted").cast("string")).alias("metric"),
        F.col("n").cast("double").alias("value"),
        F.lit(None).cast("string").alias("text"),
    )
    rep = h.report()
    stacked = rep.select(
        "row",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                    for c in ["precision", "recall", "f1", "support"]
                ]
            )
        ),
    ).select(
        F.lit("report").alias("section"),
        "row",
        "metric",
        "value",
        F.lit(None).cast("string").alias("text"),
    )
    return acc.unionByName(cells).unionByName(stacked)
