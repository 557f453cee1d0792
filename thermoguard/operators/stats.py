"""Table-wide statistics, audits and small summaries of the sensor tables.

Each summary is one aggregation: executors combine their partitions before the
shuffle, so only a handful of rows per partition move, whatever the input size
or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoguard.functions.bands import ANOMALY, band_code, band_name_of_code, is_valid_location
from thermoguard.operators.prepare import present, temperature_moments


def column_mean(raw: DataFrame, col: str = "temp") -> DataFrame:
    """Mean of the present (non-null, non-NaN) values, with their count."""
    x = present(F.col(col))
    return raw.agg(F.avg(x).alias("mean_temp"), F.count(x).alias("n_present"))


def temp_profile(raw: DataFrame, col: str = "temp") -> DataFrame:
    """Rows, missing values, mean, deviation after filling, and range."""
    return temperature_moments(raw, col).select(
        "n_rows", "n_missing", "mean", "deviation", "min_temp", "max_temp"
    )


def band_label_counts(prepared: DataFrame) -> DataFrame:
    """Rows per (category, label) of a prepared table; nulls form their own group."""
    return prepared.groupBy("category", "label").agg(F.count(F.lit(1)).alias("n"))


def distinct_categories(prepared: DataFrame) -> DataFrame:
    """Bands that hold at least one row, by name and code."""
    codes = prepared.where(F.col("category").isNotNull()).select("category").distinct()
    return codes.select(band_name_of_code(F.col("category")).alias("category_name"), "category")


def room_anomaly_rate(labeled: DataFrame, room: str = "room_id", label: str = "label") -> DataFrame:
    """Per room: labeled rows, anomalous rows (label 0) and their share.

    Rows without a room form their own group. Counts are algebraic, so each
    task folds its rows into one partial row per room before the shuffle; a
    room holding a third of the table sends one row per task, not its rows.
    """
    return (
        labeled.groupBy(room)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum((F.col(label) == F.lit(ANOMALY)).cast("long")).alias("n_anomalous"),
        )
        .select(
            F.col(room).alias("room_id"),
            "n",
            F.coalesce(F.col("n_anomalous"), F.lit(0).cast("long")).alias("n_anomalous"),
            F.try_divide(F.coalesce(F.col("n_anomalous"), F.lit(0)).cast("double"), F.col("n")).alias(
                "anomaly_rate"
            ),
        )
    )


def location_value_audit(raw: DataFrame, col: str = "out_in") -> DataFrame:
    """Rows per location value that is not exactly In or Out (null included)."""
    return (
        raw.where(~is_valid_location(F.col(col)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumnRenamed(col, "out_in")
    )


def preview(raw: DataFrame, n: int = 5, order_by: tuple[str, ...] = ("id", "received_at")) -> DataFrame:
    """The first ``n`` rows in a stable order (a top-k, not a full sort)."""
    return raw.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)


CONSISTENCY_CHECKS = ["label_mismatch", "category_mismatch", "bad_location", "missing_feature", "total"]


def labeled_consistency_check(labeled: DataFrame) -> DataFrame:
    """Count labeled rows whose label or band disagrees with their z-score, or
    whose fields a fit cannot use; one row per check, zero counts kept."""
    z = F.col("temp")
    expected_label = F.when((z < 0) | (z > 2), F.lit(0)).otherwise(F.lit(1))
    expected_category = band_code(z)
    known_z = z.isNotNull() & ~F.isnan(z)
    usable_z = known_z & (F.abs(z) != F.lit(float("inf")))
    label_bad = known_z & F.col("label").isNotNull() & (F.col("label") != expected_label)
    category_bad = known_z & F.col("category").isNotNull() & (F.col("category") != expected_category)
    location_bad = ~is_valid_location(F.col("out_in"))
    missing = ~usable_z | F.col("category").isNull() | F.col("label").isNull()
    flags = {
        "label_mismatch": label_bad,
        "category_mismatch": category_bad,
        "bad_location": location_bad,
        "missing_feature": missing,
        "total": label_bad | category_bad | location_bad | missing,
    }
    sums = labeled.agg(
        *[F.sum(F.coalesce(flag, F.lit(False)).cast("long")).alias(name) for name, flag in flags.items()]
    )
    stacked = ", ".join(f"'{name}', coalesce({name}, 0L)" for name in CONSISTENCY_CHECKS)
    return sums.selectExpr(f"stack({len(CONSISTENCY_CHECKS)}, {stacked}) as (check, n)")



COLUMN_MEAN_SQL = """
SELECT avg(CASE WHEN isnan(temp) THEN NULL ELSE temp END) AS mean_temp,
       count(CASE WHEN isnan(temp) THEN NULL ELSE temp END) AS n_present
FROM raw_readings
"""

TEMP_PROFILE_SQL = """
WITH s AS (SELECT CASE WHEN isnan(temp) THEN NULL ELSE temp END AS x FROM raw_readings)
SELECT count(*) AS n_rows, count(*) - count(x) AS n_missing, avg(x) AS mean,
       sqrt(var_pop(x) * count(x) / count(*)) AS deviation, min(x) AS min_temp, max(x) AS max_temp
FROM s
"""

ROOM_ANOMALY_RATE_SQL = """
SELECT room_id, count(*) AS n, count(*) FILTER (WHERE label = 0) AS n_anomalous,
       (count(*) FILTER (WHERE label = 0))::DOUBLE / count(*) AS anomaly_rate
FROM labeled_readings GROUP BY room_id
"""

LOCATION_VALUE_AUDIT_SQL = """
SELECT out_in, count(*) AS n FROM raw_readings
WHERE out_in IS NULL OR out_in NOT IN ('In', 'Out')
GROUP BY out_in
"""

PREVIEW_SQL = """
SELECT * FROM raw_readings ORDER BY id, received_at LIMIT 5
"""

LABELED_CONSISTENCY_CHECK_SQL = """
WITH f AS (
    SELECT
        (temp IS NOT NULL AND NOT isnan(temp) AND NOT isinf(temp)) AS ok,
        label, category, out_in, temp,
        CASE WHEN temp < 0 OR temp > 2 THEN 0 ELSE 1 END AS el,
        CASE WHEN temp < -2 THEN 0 WHEN temp < -1 THEN 1 WHEN temp < 0 THEN 2
             WHEN temp < 1 THEN 3 WHEN temp < 2 THEN 4 ELSE 5 END AS ec
    FROM labeled_readings
),
g AS (
    SELECT coalesce(ok AND label IS NOT NULL AND label <> el, false) AS lm,
           coalesce(ok AND category IS NOT NULL AND category <> ec, false) AS cm,
           coalesce(out_in NOT IN ('In', 'Out'), true) AS bl,
           (NOT coalesce(ok, false) OR category IS NULL OR label IS NULL) AS mf
    FROM f
)
SELECT 'label_mismatch' AS "check", count(*) FILTER (WHERE lm) AS n FROM g
UNION ALL SELECT 'category_mismatch', count(*) FILTER (WHERE cm) FROM g
UNION ALL SELECT 'bad_location', count(*) FILTER (WHERE bl) FROM g
UNION ALL SELECT 'missing_feature', count(*) FILTER (WHERE mf) FROM g
UNION ALL SELECT 'total', count(*) FILTER (WHERE lm OR cm OR bl OR mf) FROM g
"""
