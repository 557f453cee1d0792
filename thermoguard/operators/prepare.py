"""Preparation of raw readings into the labeled training table.

The steps are: treat NaN like a missing value, fill missing temperatures with
the table-wide mean, replace the temperature with its z-score (population
deviation, taken after filling), then add the anomaly label and the band code.

Preparation is fit-then-transform. Fitting is one global aggregation:
executors pre-aggregate their partitions and a single row of moments comes
back. Transforming is a projection with the moments as literals, so it stays
inside whole-stage code generation, folds its constants and needs no
subquery; filters on the derived columns can be pushed down freely. The same
column expressions work on a batch table and on a stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoguard.functions.bands import anomaly_label, band_code, band_name

# z-scores this close to an integer are taken to be that integer. Rounding in
# the moments moves values that lie exactly on a band edge by a few units in the
# last place; snapping restores the exact-arithmetic answer.
SNAP_TOLERANCE = 1e-10


def present(col: Column) -> Column:
    """The value, or null when it is null or NaN."""
    return F.nanvl(col, F.lit(None).cast("double"))


def temperature_moments(raw: DataFrame, col: str = "temp") -> DataFrame:
    """One row: row counts, mean, population deviation after filling, range.

    The deviation after mean filling equals the present values' sum of squared
    deviations divided by the number of rows, since filled rows add nothing. A
    column with one value has exactly that mean and deviation 0, which sums of
    doubles over several partitions would miss.
    """
    x = present(F.col(col))
    constant = F.col("min_temp") == F.col("max_temp")
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(x).alias("n_present"),
        F.avg(x).alias("mean"),
        F.var_pop(x).alias("var_present"),
        F.min(x).alias("min_temp"),
        F.max(x).alias("max_temp"),
    ).select(
        "n_rows",
        (F.col("n_rows") - F.col("n_present")).alias("n_missing"),
        "n_present",
        F.when(constant, F.col("min_temp")).otherwise(F.col("mean")).alias("mean"),
        F.when(constant, F.lit(0.0))
        .otherwise(F.sqrt(F.col("var_present") * F.col("n_present") / F.col("n_rows")))
        .alias("deviation"),
        "min_temp",
        "max_temp",
    )


@dataclass(frozen=True)
class Moments:
    """Mean and population deviation of a column after mean filling.

    Both are None when the column holds no present value.
    """

    mean: float | None
    deviation: float | None

    def mean_col(self) -> Column:
        return F.lit(self.mean).cast("double")

    def deviation_col(self) -> Column:
        return F.lit(self.deviation).cast("double")


def fit_moments(raw: DataFrame, col: str = "temp") -> Moments:
    """Run the one-row moments aggregation over the whole table."""
    row = temperature_moments(raw, col).select("mean", "deviation").first()
    return Moments(row["mean"], row["deviation"])


def snap_to_integer(z: Column, tolerance: float = SNAP_TOLERANCE) -> Column:
    """Round z to the nearest integer when it lies within ``tolerance`` of it.

    Adding 0.0 turns a negative zero into a positive one.
    """
    r = F.rint(z)
    return F.when(F.abs(z - r) <= tolerance, r + F.lit(0.0)).otherwise(z)


def zscore_expr(temp: Column, mean: Column, deviation: Column) -> Column:
    """z-score of a raw temperature given the filled column's moments.

    Filled rows sit at exactly 0.0; a constant column gives 0.0; when no
    temperature is present at all (null mean), z is null.
    """
    x = present(temp)
    return (
        F.when(mean.isNull(), F.lit(None).cast("double"))
        .when(x.isNull(), F.lit(0.0))
        .when(deviation == 0, F.lit(0.0))
        .otherwise(snap_to_integer(F.try_divide(x - mean, deviation)))
    )


def impute_mean(raw: DataFrame, col: str = "temp", moments: Moments | None = None) -> DataFrame:
    """Fill missing (null or NaN) values of ``col`` with the column's mean."""
    m = moments or fit_moments(raw, col)
    return raw.withColumn(col, F.coalesce(present(F.col(col)), m.mean_col()))


def with_zscore(
    raw: DataFrame, col: str = "temp", out: str | None = None, moments: Moments | None = None
) -> DataFrame:
    """Replace ``col`` (or add ``out``) with its z-score after mean filling."""
    m = moments or fit_moments(raw, col)
    return raw.withColumn(out or col, zscore_expr(F.col(col), m.mean_col(), m.deviation_col()))


def prepare_readings(raw: DataFrame, col: str = "temp", moments: Moments | None = None) -> DataFrame:
    """Raw readings to the labeled table: z-score in place, then label and category.

    Every input column is passed through unchanged apart from ``col``; the two
    new columns go at the end, label first. The moments are fitted on ``raw``
    unless given.
    """
    z = with_zscore(raw, col, moments=moments)
    return z.withColumn("label", anomaly_label(F.col(col))).withColumn(
        "category", band_code(F.col(col))
    )


def with_band_name(prepared: DataFrame, z_col: str = "temp", out: str = "band") -> DataFrame:
    return prepared.withColumn(out, band_name(F.col(z_col)))


# Reference SQL (DuckDB) for the prepared table over a view named raw_readings.
# Missing values are null or NaN; filled rows are exactly 0 and z-scores within
# 1e-10 of an integer are snapped to it, as in the Spark code above.
PREPARED_READINGS_SQL = """
WITH src AS (
    SELECT *, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS x FROM raw_readings
),
m AS (
    SELECT avg(x) AS mean,
           sqrt(coalesce(var_pop(x), 0) * count(x) / count(*)) AS dev
    FROM src
),
z AS (
    SELECT src.*,
           CASE WHEN m.mean IS NULL THEN NULL
                WHEN x IS NULL THEN 0.0
                WHEN m.dev = 0 THEN 0.0
                WHEN abs((x - m.mean) / m.dev - round((x - m.mean) / m.dev)) <= 1e-10
                    THEN round((x - m.mean) / m.dev) + 0.0
                ELSE (x - m.mean) / m.dev END AS z
    FROM src, m
)
SELECT id, room_id, noted_date, z AS temp, out_in, received_at,
       CAST(CASE WHEN z IS NULL THEN NULL WHEN z < 0 OR z > 2 THEN 0 ELSE 1 END AS INTEGER) AS label,
       CAST(CASE WHEN z IS NULL THEN NULL WHEN z < -2 THEN 0 WHEN z < -1 THEN 1 WHEN z < 0 THEN 2
                 WHEN z < 1 THEN 3 WHEN z < 2 THEN 4 ELSE 5 END AS INTEGER) AS category
FROM z
"""

# Reference SQL (DuckDB) for the single-column steps and summaries of the
# prepared table, each over a view named raw_readings.
IMPUTE_MEAN_SQL = """
WITH src AS (SELECT *, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS x FROM raw_readings),
m AS (SELECT avg(x) AS mean FROM src)
SELECT id, received_at, coalesce(x, m.mean) AS temp FROM src, m
"""

ZSCORE_SQL = f"SELECT id, received_at, temp AS z FROM ({PREPARED_READINGS_SQL})"

LABEL_BAND_SQL = f"SELECT id, received_at, label FROM ({PREPARED_READINGS_SQL})"

ENCODE_CATEGORY_SQL = f"SELECT id, received_at, category FROM ({PREPARED_READINGS_SQL})"

BIN_ZSCORE_SQL = f"""
SELECT id, received_at,
       CASE category WHEN 0 THEN 'Very Low' WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium Low'
                     WHEN 3 THEN 'Medium' WHEN 4 THEN 'Medium High' WHEN 5 THEN 'High' END AS band
FROM ({PREPARED_READINGS_SQL})
"""

BAND_LABEL_COUNTS_SQL = f"""
SELECT category, label, count(*) AS n FROM ({PREPARED_READINGS_SQL}) GROUP BY category, label
"""

DISTINCT_CATEGORIES_SQL = f"""
SELECT DISTINCT
       CASE category WHEN 0 THEN 'Very Low' WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium Low'
                     WHEN 3 THEN 'Medium' WHEN 4 THEN 'Medium High' WHEN 5 THEN 'High' END AS category_name,
       category
FROM ({PREPARED_READINGS_SQL}) WHERE category IS NOT NULL
"""
