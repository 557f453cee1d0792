"""Percentiles of temperatures from stored summaries that can be merged.

Each delivery of readings is summed up once, in one quantile sketch (KLL) for each room,
week and month. Weeks and months are then merged from the sketches. Their rank error stays
below one percent, however the readings were split into deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a sketch; its ranks are off by about 0.5 % at most.
SKETCH_K = 1000
PERCENTS = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def summaries(readings: DataFrame) -> DataFrame:
    """(room_id, week, month, n, sketch) of the temperatures that are there."""
    at = F.col("received_at")
    periods = {p: F.to_date(F.date_trunc(p, at)).alias(p) for p in ("week", "month")}
    present = readings.where(F.col("temp").isNotNull() & ~F.isnan("temp"))
    return present.groupBy("room_id", *periods.values()).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("temp", F.lit(SKETCH_K)).alias("sketch")
    )


def percentiles(stored: DataFrame) -> DataFrame:
    """(room_id, period, starts, n, p05, p50, p95) per week and month, from ``summaries``."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.col(p).alias("starts")) for p in ("week", "month")])
    merged = (
        stored.select("room_id", "n", "sketch", F.inline(periods))
        .groupBy("room_id", "period", "starts")
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in PERCENTS.items()]
    return merged.select("room_id", "period", "starts", "n", *found)
