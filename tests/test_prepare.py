"""Preparation against a plain-Python computation of the same rules."""

import math

import pytest
from pyspark.sql import types as T

from thermoguard.functions.bands import BAND_NAMES
from thermoguard.operators.prepare import impute_mean, prepare_readings, temperature_moments, with_band_name
from thermoguard.sources.tables import RAW_READINGS, read_table

SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("out_in", T.StringType()),
    ]
)


def brute_force(temps):
    present = [t for t in temps if t is not None and not math.isnan(t)]
    if not present:
        return [None] * len(temps)
    mean = sum(present) / len(present)
    filled = [mean if (t is None or math.isnan(t)) else t for t in temps]
    sd = math.sqrt(sum((x - mean) ** 2 for x in filled) / len(filled))
    out = []
    for t in temps:
        if t is None or math.isnan(t) or sd == 0:
            out.append(0.0)
            continue
        z = (t - mean) / sd
        if abs(z - round(z)) <= 1e-10:
            z = float(round(z))
        out.append(z)
    return out


def label_of(z):
    return None if z is None else int(0.0 <= z <= 2.0)


def band_of(z):
    if z is None:
        return None
    return sum(z >= e for e in (-2.0, -1.0, 0.0, 1.0, 2.0))


def run(spark, temps):
    rows = [(f"r{i}", t, "In") for i, t in enumerate(temps)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r for r in prepare_readings(df).collect()}
    return [got[f"r{i}"] for i in range(len(temps))]


@pytest.mark.parametrize(
    "temps",
    [
        [20.0, 22.5, None, float("nan"), 35.0, 18.0, 19.5, 20.0, 20.0, 60.0, -5.0],
        # Values that put z exactly on the band edges -2 .. 2 (mean 0, deviation 1).
        [-2.0, -1.0, 0.0, 1.0, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0],
        [7.0, 7.0, None, 7.0],
        [None, None, float("nan")],
        [3.0],
    ],
)
def test_prepare_matches_plain_python(spark, temps):
    rows = run(spark, temps)
    want = brute_force(temps)
    for row, z in zip(rows, want):
        if z is None:
            assert row["temp"] is None and row["label"] is None and row["category"] is None
            continue
        assert row["temp"] == pytest.approx(z, abs=1e-9)
        assert row["label"] == label_of(z)
        assert row["category"] == band_of(z)


def test_edges_are_left_closed_and_two_is_normal(spark):
    # Population deviation of this column is exactly 1 and its mean exactly 0.
    temps = [-2.0, -1.0, 0.0, 1.0, 2.0] + [0.0] * 5
    rows = with_band_name(prepare_readings(spark.createDataFrame(
        [(f"r{i}", t, "In") for i, t in enumerate(temps)], SCHEMA))).collect()
    by_z = {r["temp"]: (r["band"], r["category"], r["label"]) for r in rows}
    assert by_z[-2.0] == ("Low", 1, 0)
    assert by_z[-1.0] == ("Medium Low", 2, 0)
    assert by_z[0.0] == ("Medium", 3, 1)
    assert by_z[1.0] == ("Medium High", 4, 1)
    assert by_z[2.0] == ("High", 5, 1)
    assert BAND_NAMES[0] == "Very Low"


def test_impute_fills_only_temp(spark):
    df = spark.createDataFrame([("a", None, None), ("b", 4.0, "In"), ("c", float("nan"), "Out"), ("d", 8.0, "In")], SCHEMA)
    got = {r["id"]: (r["temp"], r["out_in"]) for r in impute_mean(df).collect()}
    assert got == {"a": (6.0, None), "b": (4.0, "In"), "c": (6.0, "Out"), "d": (8.0, "In")}


def test_moments_on_whole_table(spark, odd_dir):
    raw = read_table(spark, odd_dir, RAW_READINGS)
    temps = [r["temp"] for r in raw.select("temp").collect()]
    present = [t for t in temps if t is not None and not math.isnan(t)]
    m = temperature_moments(raw).first()
    assert m["n_rows"] == len(temps)
    assert m["n_missing"] == len(temps) - len(present)
    mean = sum(present) / len(present)
    assert m["mean"] == pytest.approx(mean, rel=1e-12)
    sd = math.sqrt(sum((x - mean) ** 2 for x in present) / len(temps))
    assert m["deviation"] == pytest.approx(sd, rel=1e-9)
