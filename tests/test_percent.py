"""Percentage text against Python's own two-decimal formatting."""

import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoguard.functions.percent import percent_text


def python_text(x):
    # Exact decimal value of the double x * 100, rounded half to even.
    y = Decimal(x * 100.0)
    return f"{y.quantize(Decimal('0.01'), rounding=ROUND_HALF_EVEN)}%"


def test_percent_text_matches_exact_rounding(spark):
    rng = random.Random(7)
    values = [0.0, 1.0, 0.5, 0.90625, 0.123450, 0.999949, 0.999951, 0.00005, 0.00015, 0.33333333]
    values += [rng.random() for _ in range(2000)]
    values += [k / 80000 for k in range(0, 80001, 37)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r["i"]: r["t"] for r in df.select("i", percent_text(F.col("x")).alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_text(v), v
    assert python_text(0.90625) == "90.62%"


def test_percent_text_of_null(spark):
    df = spark.createDataFrame([(None,)], T.StructType([T.StructField("x", T.DoubleType())]))
    assert df.select(percent_text(F.col("x"))).first()[0] is None
