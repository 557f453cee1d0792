"""Preparing CSV exports as they arrive, with the moments of all files so far.

Moments are kept as sums that can be merged: rows, present temperatures, and the first two
powers of their distance from a fixed center. A delivery adds its own files to the sums
stored by the one before, and never reads old files again.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoguard.functions.bands import anomaly_label, band_code
from thermoguard.operators.prepare import zscore_expr
from thermoguard.sources.csv_files import finite_number

SUMS = {"n_rows": F.sum, "n_present": F.sum, "s1": F.sum, "s2": F.sum, "lo": F.min, "hi": F.max}
TOTALS_SCHEMA = "n_rows long, n_present long, s1 double, s2 double, lo double, hi double, center double"


@dataclass(frozen=True)
class RunningTotals:
    """Sums over all temperatures seen; ``center`` is None until there is one."""

    n_rows: int = 0
    n_present: int = 0
    s1: float = 0.0
    s2: float = 0.0
    lo: float | None = None
    hi: float | None = None
    center: float | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(asdict(self).values())], TOTALS_SCHEMA)


def file_totals(rows: DataFrame, before: RunningTotals) -> tuple[DataFrame, RunningTotals]:
    """For each file of ``rows`` (file_name, temp as text) the totals up to its end, and those of all.

    Texts that are no finite number don't count; missing temperatures count as rows.
    """
    number = finite_number(F.col("temp"))
    center = before.center
    if center is None:
        center = rows.agg(F.avg(number)).first()[0]
    x = number - F.lit(center).cast("double")
    by_file = rows.groupBy("file_name").agg(
        F.count(F.when(F.col("temp").isNull() | number.isNotNull(), 1)).alias("n_rows"),
        F.count(number).alias("n_present"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("s1"),
        F.coalesce(F.sum(x * x), F.lit(0.0)).alias("s2"),
        F.min(number).alias("lo"),
        F.max(number).alias("hi"),
    )
    # One row for each file of this delivery.
    upto = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, 0)

    def with_before(name: str, total: Column) -> Column:
        old = F.lit(getattr(before, name))
        if name in ("lo", "hi"):
            return (F.least if name == "lo" else F.greatest)(total, old.cast("double"))
        return total + old

    running = by_file.select("file_name", *[with_before(k, f(k).over(upto)).alias(k) for k, f in SUMS.items()])
    last = running.orderBy(F.desc("file_name")).first()
    after = RunningTotals(**{k: last[k] for k in SUMS}, center=center) if last else before
    return running, after


def prepared_rows(rows: DataFrame, running: DataFrame, center: float | None) -> DataFrame:
    """``rows`` with temp standardised by the totals of their file, then label and category."""
    number = finite_number(F.col("temp"))
    offset = F.try_divide("s1", "n_present")
    constant = F.col("lo") == F.col("hi")
    mean = F.when(constant, F.col("lo")).otherwise(offset + F.lit(center).cast("double"))
    squares = F.greatest(F.col("s2") - F.col("n_present") * offset * offset, F.lit(0.0))
    deviation = F.when(constant, 0.0).otherwise(F.sqrt(F.try_divide(squares, F.col("n_rows"))))
    z = F.when(F.col("temp").isNull() | number.isNotNull(), zscore_expr(number, mean, deviation))
    joined = rows.join(running, "file_name").withColumn("temp", z)
    return joined.select(*rows.columns).withColumn("label", anomaly_label(F.col("temp"))).withColumn("category", band_code(F.col("temp")))
