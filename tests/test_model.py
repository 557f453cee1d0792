"""Model fitting and scoring against a plain NumPy solution."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from thermoguard.operators import model as M
from thermoguard.sources.tables import LABELED_READINGS, MODEL_PARAMS, read_table


def newton_fit(X, y, c=1.0, iters=50):
    """Class-balanced, L2 logistic regression with an unpenalised intercept."""
    n = len(y)
    w = np.where(y == 1, n / (2.0 * (y == 1).sum()), n / (2.0 * (y == 0).sum()))
    A = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(A.shape[1])
    reg = np.eye(A.shape[1]) / c
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-A @ beta))
        grad = A.T @ (w * (p - y)) + reg @ beta
        hess = (A * (w * p * (1 - p))[:, None]).T @ A + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def standardised(table):
    temp = np.asarray(table["temp"], dtype=float)
    loc = np.array([{"In": 0.0, "Out": 1.0}[v] for v in table["out_in"]])
    cat = np.asarray(table["category"], dtype=float)
    X = np.column_stack([temp, loc, cat])
    centers = X.mean(axis=0)
    scales = X.std(axis=0)
    scales[scales == 0] = 1.0
    return (X - centers) / scales, centers, scales


def test_fit_matches_newton(spark, small_dir):
    table = pq.read_table(f"{small_dir}/{LABELED_READINGS}.parquet").to_pydict()
    Xs, centers, scales = standardised(table)
    y = np.asarray(table["label"], dtype=float)
    beta = newton_fit(Xs, y)

    fitted = M.fit_logistic(read_table(spark, small_dir, LABELED_READINGS))
    for i, t in enumerate(M.FEATURE_TERMS):
        assert fitted.centers[t] == pytest.approx(centers[i], rel=1e-9, abs=1e-12)
        assert fitted.scales[t] == pytest.approx(scales[i], rel=1e-9)
        assert fitted.coefficients[t] == pytest.approx(beta[i], abs=1e-4)
    assert fitted.intercept == pytest.approx(beta[-1], abs=1e-4)


def test_fit_refuses_one_class_and_bad_location(spark):
    one_class = spark.createDataFrame(
        [("a", 0.1, "In", 1, 3), ("b", 0.5, "Out", 1, 3)], "id string, temp double, out_in string, label int, category int"
    )
    with pytest.raises(M.ModelError, match="one class"):
        M.fit_logistic(one_class)
    bad = spark.createDataFrame(
        [("a", 0.1, "In", 1, 3), ("b", -0.5, "inside", 0, 2)], "id string, temp double, out_in string, label int, category int"
    )
    with pytest.raises(M.ModelError, match="out_in"):
        M.fit_logistic(bad)


def test_frozen_model_predicts_by_margin_sign(spark, small_dir):
    params = read_table(spark, small_dir, MODEL_PARAMS)
    models = M.frozen_models(params)
    assert models
    labeled = read_table(spark, small_dir, LABELED_READINGS)
    got = {
        (r["id"], r["model_id"]): r["predicted"]
        for r in M.predict_with_models(labeled, models).collect()
    }
    rows = labeled.select("id", "temp", "out_in", "category").collect()
    for m in models:
        for r in rows[:500]:
            x = {"temp": r["temp"], "out/in": {"In": 0.0, "Out": 1.0}.get(r["out_in"]), "category": r["category"]}
            if x["out/in"] is None:
                assert got[(r["id"], m.model_id)] is None
                continue
            margin = m.intercept + sum(
                m.coefficients[t] * (x[t] - m.centers[t]) / m.scales[t] for t in M.FEATURE_TERMS
            )
            assert got[(r["id"], m.model_id)] == (1 if margin > 0 else 0)


def test_class_weights(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (0,)], "label int")
    got = {r["label"]: r["weight"] for r in M.class_weights(df).collect()}
    assert got == {1: pytest.approx(4 / 6), 0: pytest.approx(2.0)}


def test_scaler_fit_constant_feature(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "In", 3), ("b", 3.0, "In", 3)], "id string, temp double, out_in string, category int"
    )
    got = {r["feature"]: (r["center"], r["scale"]) for r in M.scaler_fit(df).collect()}
    assert got == {"temp": (2.0, 1.0), "out/in": (0.0, 1.0), "category": (3.0, 1.0)}
