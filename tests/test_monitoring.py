"""Per-room anomaly rates and per-week model disagreement against plain Python."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from thermoguard.operators import model as M
from thermoguard.operators.model import FEATURE_TERMS, LinearModel
from thermoguard.operators.stats import room_anomaly_rate
from thermoguard.sources.tables import LABELED_READINGS, LABELED_SCHEMA, MODEL_PARAMS, read_table

# Labeled rows made up for this test: a room holding most rows, a null room,
# an exact repeated row, a NaN temperature and an out_in value no model can use,
# spread over two weeks (2026-03-02 and 2026-03-09 are Mondays).
ROWS = [
    ("a1", "hot", "d", 0.5, "In", dt.datetime(2026, 3, 2, 0, 0, 0), 1, 3),
    ("a2", "hot", "d", -0.5, "Out", dt.datetime(2026, 3, 4, 12, 0, 0), 0, 2),
    ("a2", "hot", "d", -0.5, "Out", dt.datetime(2026, 3, 4, 12, 0, 0), 0, 2),
    ("a3", "hot", "d", 2.5, "In", dt.datetime(2026, 3, 8, 23, 59, 59), 0, 5),
    ("a4", "hot", "d", 1.5, "Out", dt.datetime(2026, 3, 9, 0, 0, 0), 1, 4),
    ("a5", "hot", "d", float("nan"), "In", dt.datetime(2026, 3, 10, 8, 0, 0), 1, 3),
    ("b1", None, "d", -2.5, "In", dt.datetime(2026, 3, 11, 8, 0, 0), 0, 0),
    ("c1", "cold", "d", 0.1, "inside", dt.datetime(2026, 3, 3, 8, 0, 0), 1, 3),
    ("c2", "cold", "d", 1.0, "Out", dt.datetime(2026, 3, 12, 8, 0, 0), 1, 4),
]

MODELS = [
    LinearModel(
        centers={t: 0.0 for t in FEATURE_TERMS},
        scales={t: 1.0 for t in FEATURE_TERMS},
        coefficients={"temp": 1.0, "out/in": 0.0, "category": 0.0},
        intercept=0.0,
        model_id="sign",
    ),
    LinearModel(
        centers={"temp": 1.0, "out/in": 0.5, "category": 3.0},
        scales={"temp": 2.0, "out/in": 0.5, "category": 1.5},
        coefficients={"temp": -1.0, "out/in": 0.3, "category": 0.2},
        intercept=0.4,
        model_id="mixed",
    ),
]


def plain_verdict(model, temp, out_in, category):
    loc = {"In": 0.0, "Out": 1.0}.get(out_in)
    if loc is None:
        return None
    x = {"temp": temp, "out/in": loc, "category": float(category)}
    margin = model.intercept + sum(
        model.coefficients[t] * (x[t] - model.centers[t]) / model.scales[t] for t in FEATURE_TERMS
    )
    # A NaN margin compares greater than every number, as in Spark SQL.
    return 1 if (math.isnan(margin) or margin > 0) else 0


def monday(ts):
    return (ts - dt.timedelta(days=ts.weekday())).date()


@pytest.fixture()
def labeled(spark):
    return spark.createDataFrame(ROWS, LABELED_SCHEMA)


def test_room_anomaly_rate_matches_plain_python(labeled):
    want = defaultdict(lambda: [0, 0])
    for r in ROWS:
        want[r[1]][0] += 1
        want[r[1]][1] += r[6] == 0
    got = {r["room_id"]: (r["n"], r["n_anomalous"], r["anomaly_rate"]) for r in room_anomaly_rate(labeled).collect()}
    assert got == {room: (n, a, a / n) for room, (n, a) in want.items()}


def test_disagreement_by_model_matches_plain_python(labeled):
    want = defaultdict(lambda: [0, 0, 0])
    for r in ROWS:
        for m in MODELS:
            key = (monday(r[5]), m.model_id)
            verdict = plain_verdict(m, r[3], r[4], r[7])
            want[key][0] += 1
            if verdict is not None:
                want[key][1] += 1
                want[key][2] += verdict != r[6]
    week = F.to_date(F.date_trunc("week", F.col("received_at")))
    got = {
        (r["week_start"], r["model_id"]): (r["n"], r["n_scored"], r["n_disagree"], r["disagree_rate"])
        for r in M.disagreement_by_model(labeled, MODELS, {"week_start": week}).collect()
    }
    assert got == {k: (n, s, d, d / s if s else None) for k, (n, s, d) in want.items()}


def test_disagreement_passes_cover_every_model(spark, odd_dir, monkeypatch):
    # More models than one pass scores: the passes together must give every model.
    monkeypatch.setattr(M, "MODELS_PER_PASS", 2)
    labeled = read_table(spark, odd_dir, LABELED_READINGS)
    models = M.frozen_models(read_table(spark, odd_dir, MODEL_PARAMS))
    out = M.disagreement_by_model(labeled, models, {"room_id": F.col("room_id")})
    per_model = {r["model_id"]: r["n"] for r in out.groupBy("model_id").agg(F.sum("n").alias("n")).collect()}
    assert set(per_model) == {m.model_id for m in models}
    assert set(per_model.values()) == {labeled.count()}
