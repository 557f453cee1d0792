"""Temperature bands, anomaly labels and location codes as column expressions.

A z-score falls into one of six left-closed bands with edges at -2, -1, 0, 1 and
2. A reading is labeled normal (1) when its z-score lies in the closed interval
[0, 2] and anomalous (0) otherwise, so z = 2 is band High yet normal: the label
is never derived from the band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band names and their fixed codes, lowest band first.
BAND_NAMES = ["Very Low", "Low", "Medium Low", "Medium", "Medium High", "High"]
# Upper edges of the first five bands; the last band is open above.
BAND_EDGES = [-2.0, -1.0, 0.0, 1.0, 2.0]

# Labels: 0 is the anomaly class, 1 the normal class.
ANOMALY = 0
NORMAL = 1
NORMAL_LOW = 0.0
NORMAL_HIGH = 2.0

# Indoor/outdoor flag codes used by the model.
LOCATION_CODES = {"In": 0, "Out": 1}


def band_code(z: Column) -> Column:
    """Band code 0..5 of a z-score; null for a null z-score."""
    expr = None
    for code, edge in enumerate(BAND_EDGES):
        expr = F.when(z < edge, F.lit(code)) if expr is None else expr.when(z < edge, F.lit(code))
    return expr.when(z.isNotNull(), F.lit(len(BAND_EDGES))).cast("int")


def band_name(z: Column) -> Column:
    """Band name of a z-score; null for a null z-score."""
    expr = None
    for name, edge in zip(BAND_NAMES, BAND_EDGES):
        expr = F.when(z < edge, F.lit(name)) if expr is None else expr.when(z < edge, F.lit(name))
    return expr.when(z.isNotNull(), F.lit(BAND_NAMES[-1]))


def band_name_of_code(code: Column) -> Column:
    """Band name for a band code, through a literal lookup map."""
    pairs = []
    for i, name in enumerate(BAND_NAMES):
        pairs += [F.lit(i), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), code)


def anomaly_label(z: Column, low: float = NORMAL_LOW, high: float = NORMAL_HIGH) -> Column:
    """1 (normal) when low <= z <= high, 0 (anomaly) otherwise, null for null z."""
    return (
        F.when(z.isNull(), F.lit(None))
        .when((z < low) | (z > high), F.lit(ANOMALY))
        .otherwise(F.lit(NORMAL))
        .cast("int")
    )


def location_code(out_in: Column) -> Column:
    """0 for exactly ``In``, 1 for exactly ``Out``, null for anything else."""
    expr = None
    for text, code in LOCATION_CODES.items():
        cond = out_in == F.lit(text)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def is_valid_location(out_in: Column) -> Column:
    """True only for the exact texts ``In`` and ``Out``; null counts as invalid."""
    return F.coalesce(out_in.isin(*LOCATION_CODES), F.lit(False))


# Reference SQL (DuckDB) for the location code of every raw reading.
ENCODE_LOCATION_SQL = """
SELECT id, received_at,
       CAST(CASE WHEN out_in = 'In' THEN 0 WHEN out_in = 'Out' THEN 1 END AS INTEGER) AS out_in_code
FROM raw_readings
"""
