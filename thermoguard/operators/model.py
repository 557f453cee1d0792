"""The anomaly classifier: features, scaler, class weights, fitting and scoring.

A model is a handful of numbers: per-feature center and scale, one weight per
scaled feature and an intercept. Fitting is a distributed job with a tiny
result (one aggregation for the moments, then MLlib's logistic regression);
applying is a column expression with the numbers as literals, so one code path
scores batch tables and streams without a UDF or a join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoguard.functions.bands import is_valid_location, location_code

# Model terms in feature order, then the intercept. ``out/in`` is the location
# flag, coded In = 0 and Out = 1.
FEATURE_TERMS = ["temp", "out/in", "category"]
INTERCEPT = "intercept"
TERMS = FEATURE_TERMS + [INTERCEPT]

PREDICTION_TEXT = {1: "Normal", 0: "Anomalik"}
ROUTE_OF_CLASS = {1: "iot_normal", 0: "iot_anormal"}

MODEL_FRAME_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)


class ModelError(ValueError):
    """The data cannot be fitted, or a model is incomplete."""


def table_features(df: DataFrame, out_in: str = "out_in") -> dict[str, Column]:
    """The model's three features as double columns of a readings table."""
    return {
        "temp": F.col("temp").cast("double"),
        "out/in": location_code(F.col(out_in)).cast("double"),
        "category": F.col("category").cast("double"),
    }


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


@dataclass(frozen=True)
class LinearModel:
    """Scaler and logistic-regression weights kept together."""

    centers: dict[str, float]
    scales: dict[str, float]
    coefficients: dict[str, float]
    intercept: float
    model_id: str = "serving"
    iterations: int | None = field(default=None, compare=False)

    def scaled(self, features: dict[str, Column]) -> dict[str, Column]:
        return {
            t: (features[t] - F.lit(self.centers[t])) / F.lit(self.scales[t]) for t in FEATURE_TERMS
        }

    def margin(self, features: dict[str, Column]) -> Column:
        """intercept + sum of coefficient * (x - center) / scale, in double precision."""
        s = self.scaled(features)
        expr = F.lit(self.intercept)
        for t in FEATURE_TERMS:
            expr = expr + F.lit(self.coefficients[t]) * s[t]
        return expr

    def predict(self, features: dict[str, Column]) -> Column:
        """Class 1 (normal) when the margin is positive, else 0; null if a feature is."""
        m = self.margin(features)
        return F.when(m.isNull(), F.lit(None)).when(m > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(t, self.centers[t], self.scales[t], self.coefficients[t]) for t in FEATURE_TERMS]
        rows.append((INTERCEPT, None, None, self.intercept))
        return spark.createDataFrame(rows, MODEL_FRAME_SCHEMA)


def prediction_text(predicted: Column) -> Column:
    return F.when(predicted == 1, F.lit(PREDICTION_TEXT[1])).when(
        predicted == 0, F.lit(PREDICTION_TEXT[0])
    )


def route_of(predicted: Column) -> Column:
    return F.when(predicted == 1, F.lit(ROUTE_OF_CLASS[1])).when(
        predicted == 0, F.lit(ROUTE_OF_CLASS[0])
    )


# ---------------------------------------------------------------- fitting input


def fit_moments(df: DataFrame, out_in: str = "out_in", label: str = "label") -> DataFrame:
    """One row: counts for validation, class counts, and per-feature moments.

    Without a ``label`` column (scaling only) the class counts are left out.
    """
    feats = table_features(df, out_in)
    has_label = label in df.columns
    usable = is_finite(feats["temp"]) & is_finite(feats["category"])
    if has_label:
        usable = usable & F.col(label).isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum((~is_valid_location(F.col(out_in))).cast("long")).alias("n_bad_location"),
        F.sum((~usable).cast("long")).alias("n_missing"),
    ]
    if has_label:
        aggs += [
            F.sum((F.col(label) == 1).cast("long")).alias("n_label1"),
            F.sum((F.col(label) == 0).cast("long")).alias("n_label0"),
            F.sum((~F.col(label).isin(0, 1)).cast("long")).alias("n_label_other"),
        ]
    for i, t in enumerate(FEATURE_TERMS):
        x = feats[t]
        aggs += [
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_pop(x).alias(f"sd_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    return df.agg(*aggs)


def scale_of(sd: Column, lo: Column, hi: Column) -> Column:
    """Population deviation, or 1 for a constant (or empty) feature."""
    return F.when(lo == hi, F.lit(1.0)).when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)


def scaler_fit(df: DataFrame, out_in: str = "out_in") -> DataFrame:
    """Center and scale per feature; the job fails if a location value is invalid."""
    m = fit_moments(df, out_in)
    # The error is part of the value, so that no unused column can be dropped with it.
    refused = F.raise_error(
        F.concat(
            F.lit("cannot fit: "),
            F.col("n_bad_location").cast("string"),
            F.lit(" rows have an out_in value other than In or Out"),
        )
    ).cast("double")
    rows = []
    for i, t in enumerate(FEATURE_TERMS):
        rows.append(
            F.struct(
                F.lit(t).alias("feature"),
                F.when(F.col("n_bad_location") > 0, refused).otherwise(F.col(f"mean_{i}")).alias("center"),
                scale_of(F.col(f"sd_{i}"), F.col(f"min_{i}"), F.col(f"max_{i}")).alias("scale"),
            )
        )
    return m.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights: n / (classes * n_label) for each label present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_label"))
    # One row per label value reaches this window, so gathering them into a
    # single partition for the totals moves a handful of rows, not the table.
    whole = Window.partitionBy()
    return counts.select(
        F.col(label).alias("label"),
        "n_label",
        (F.sum("n_label").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n_label"))).alias("weight"),
    )


def _validate(m) -> None:
    if m["n"] == 0:
        raise ModelError("cannot fit: no training rows")
    if m["n_bad_location"]:
        raise ModelError(f"cannot fit: {m['n_bad_location']} rows have an out_in value other than In or Out")
    if m["n_missing"]:
        raise ModelError(f"cannot fit: {m['n_missing']} rows have a missing or non-finite feature or label")
    if m["n_label_other"]:
        raise ModelError(f"cannot fit: {m['n_label_other']} rows have a label other than 0 or 1")
    if not m["n_label0"] or not m["n_label1"]:
        raise ModelError("cannot fit: the label column holds one class only")


# ------------------------------------------------------------------- fitting


def fit_logistic(
    df: DataFrame,
    out_in: str = "out_in",
    label: str = "label",
    c: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-9,
    model_id: str = "serving",
) -> LinearModel:
    """Fit the class-balanced, L2-regularised logistic regression.

    Minimises C * sum(w_i * logloss_i) + |beta|^2 / 2 over features standardised
    with the fitted rows' mean and population deviation; the intercept is not
    penalised and w_i = n / (2 * n_class). MLlib minimises the weighted mean
    loss plus regParam / 2 * |beta|^2, and the balanced weights sum to n, so
    regParam = 1 / (C * n) gives the same optimum.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    m = fit_moments(df, out_in, label).collect()[0]
    _validate(m)
    n = m["n"]
    centers, scales = {}, {}
    for i, t in enumerate(FEATURE_TERMS):
        centers[t] = float(m[f"mean_{i}"])
        sd, lo, hi = m[f"sd_{i}"], m[f"min_{i}"], m[f"max_{i}"]
        scales[t] = 1.0 if (lo == hi or not sd) else float(sd)
    w1 = n / (2.0 * m["n_label1"])
    w0 = n / (2.0 * m["n_label0"])

    scaler = LinearModel(centers, scales, {t: 0.0 for t in FEATURE_TERMS}, 0.0)
    scaled = scaler.scaled(table_features(df, out_in))
    cols = [f"f{i}" for i in range(len(FEATURE_TERMS))]
    train = df.select(
        *[scaled[t].alias(cn) for t, cn in zip(FEATURE_TERMS, cols)],
        F.col(label).cast("double").alias("y"),
        F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0)).alias("w"),
    )
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(train)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="y",
        weightCol="w",
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    fitted = lr.fit(assembled)
    coefs = fitted.coefficients.toArray().tolist()
    return LinearModel(
        centers,
        scales,
        dict(zip(FEATURE_TERMS, coefs)),
        float(fitted.intercept),
        model_id=model_id,
        iterations=fitted.summary.totalIterations,
    )


# ------------------------------------------------------------- frozen models


def frozen_models(params: DataFrame, model_id: str | None = None) -> list[LinearModel]:
    """Frozen models from a (model_id, term, center, scale, coefficient) table.

    The table is small by nature (four rows per model); copies of a row are
    dropped. Every model must have all four terms with usable numbers.
    """
    if model_id is not None:
        params = params.where(F.col("model_id") == model_id)
    rows = params.select("model_id", "term", "center", "scale", "coefficient").distinct().collect()
    by_model: dict[str, dict[str, tuple]] = {}
    for r in rows:
        terms = by_model.setdefault(r["model_id"], {})
        if r["term"] in terms and terms[r["term"]] != tuple(r)[2:]:
            raise ModelError(f"model {r['model_id']}: term {r['term']} is given twice with different values")
        terms[r["term"]] = tuple(r)[2:]
    if model_id is not None and model_id not in by_model:
        raise ModelError(f"model {model_id} is not in the model table")
    models = []
    for mid in sorted(by_model):
        terms = by_model[mid]
        missing = [t for t in TERMS if t not in terms]
        if missing:
            raise ModelError(f"model {mid} lacks the terms {missing}")
        centers, scales, coefs = {}, {}, {}
        for t in FEATURE_TERMS:
            center, scale, coef = terms[t]
            if center is None or scale is None or coef is None or not scale > 0:
                raise ModelError(f"model {mid}: term {t} needs a center, a positive scale and a coefficient")
            centers[t], scales[t], coefs[t] = float(center), float(scale), float(coef)
        intercept = terms[INTERCEPT][2]
        if intercept is None:
            raise ModelError(f"model {mid} has no intercept value")
        models.append(LinearModel(centers, scales, coefs, float(intercept), model_id=mid))
    return models


def frozen_model(params: DataFrame, model_id: str) -> LinearModel:
    return frozen_models(params, model_id)[0]


# ------------------------------------------------------------------- scoring

# Models scored per pass over the data when many models are compared.
MODELS_PER_PASS = 64


def _chunks(models: list[LinearModel]) -> list[list[LinearModel]]:
    return [models[i : i + MODELS_PER_PASS] for i in range(0, len(models), MODELS_PER_PASS)]


def scaler_apply(df: DataFrame, model: LinearModel, out_in: str = "out_in") -> DataFrame:
    s = model.scaled(table_features(df, out_in))
    return df.select(
        "id",
        s["temp"].alias("temp_s"),
        s["out/in"].alias("out_in_s"),
        s["category"].alias("category_s"),
    )


def predict_with_models(df: DataFrame, models: list[LinearModel], out_in: str = "out_in") -> DataFrame:
    """One row per (row, model): id, model_id, predicted."""
    feats = table_features(df, out_in)
    parts = []
    for chunk in _chunks(models):
        pairs = F.array(
            *[
                F.struct(F.lit(m.model_id).alias("model_id"), m.predict(feats).alias("predicted"))
                for m in chunk
            ]
        )
        parts.append(df.select("id", F.inline(pairs)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accuracy_by_model(df: DataFrame, models: list[LinearModel], label: str = "label", out_in: str = "out_in") -> DataFrame:
    """Per model: rows, rows predicted as their label, and the share."""
    feats = table_features(df, out_in)
    parts = []
    for chunk in _chunks(models):
        sums = df.agg(
            F.count(F.lit(1)).alias("n"),
            *[
                F.sum(F.coalesce((m.predict(feats) == F.col(label)), F.lit(False)).cast("long")).alias(f"c{i}")
                for i, m in enumerate(chunk)
            ],
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(m.model_id).alias("model_id"),
                    F.col("n").alias("n"),
                    F.coalesce(F.col(f"c{i}"), F.lit(0).cast("long")).alias("correct"),
                )
                for i, m in enumerate(chunk)
            ]
        )
        parts.append(sums.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n")))


def disagreement_by_model(
    df: DataFrame,
    models: list[LinearModel],
    by: dict[str, Column],
    label: str = "label",
    out_in: str = "out_in",
) -> DataFrame:
    """Per group of ``by`` (output name to column) and model: rows, rows the
    model can score, and those whose verdict differs from the label, with that
    share of the scored rows.

    Each pass over the data scores up to MODELS_PER_PASS models inside one
    grouped aggregation; the per-model counts are partial-aggregated per task,
    so a group holding most rows still moves one row per task.
    """
    feats = table_features(df, out_in)
    parts = []
    for chunk in _chunks(models):
        aggs = [F.count(F.lit(1)).alias("n")]
        for i, m in enumerate(chunk):
            verdict = m.predict(feats)
            aggs.append(F.count(verdict).alias(f"s{i}"))
            aggs.append(F.sum(F.coalesce(verdict != F.col(label), F.lit(False)).cast("long")).alias(f"d{i}"))
        grouped = df.groupBy(*[c.alias(name) for name, c in by.items()]).agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(m.model_id).alias("model_id"),
                    F.col("n").alias("n"),
                    F.col(f"s{i}").alias("n_scored"),
                    F.coalesce(F.col(f"d{i}"), F.lit(0).cast("long")).alias("n_disagree"),
                )
                for i, m in enumerate(chunk)
            ]
        )
        parts.append(grouped.select(*by, F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("disagree_rate", F.try_divide(F.col("n_disagree").cast("double"), F.col("n_scored")))


# Reference SQL (DuckDB) over views named labeled_readings and model_params.
SCALER_FIT_SQL = """
WITH f AS (
    SELECT temp AS x0, CASE out_in WHEN 'In' THEN 0.0 WHEN 'Out' THEN 1.0 END AS x1,
           CAST(category AS DOUBLE) AS x2
    FROM labeled_readings
)
SELECT 'temp' AS feature, avg(x0) AS center,
       CASE WHEN min(x0) = max(x0) THEN 1.0 ELSE stddev_pop(x0) END AS scale FROM f
UNION ALL
SELECT 'out/in', avg(x1), CASE WHEN min(x1) = max(x1) THEN 1.0 ELSE stddev_pop(x1) END FROM f
UNION ALL
SELECT 'category', avg(x2), CASE WHEN min(x2) = max(x2) THEN 1.0 ELSE stddev_pop(x2) END FROM f
"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT label, count(*) AS n_label FROM labeled_readings GROUP BY label)
SELECT label, n_label,
       (SELECT sum(n_label) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * n_label) AS weight
FROM c
"""

# Frozen models in wide form, and the margin of every labeled row under each.
FROZEN_MARGIN_SQL = """
WITH p AS (SELECT DISTINCT model_id, term, center, scale, coefficient FROM model_params),
m AS (
    SELECT model_id,
           max(center) FILTER (WHERE term = 'temp') AS ct,
           max(scale) FILTER (WHERE term = 'temp') AS st,
           max(coefficient) FILTER (WHERE term = 'temp') AS wt,
           max(center) FILTER (WHERE term = 'out/in') AS co,
           max(scale) FILTER (WHERE term = 'out/in') AS so,
           max(coefficient) FILTER (WHERE term = 'out/in') AS wo,
           max(center) FILTER (WHERE term = 'category') AS cc,
           max(scale) FILTER (WHERE term = 'category') AS sc,
           max(coefficient) FILTER (WHERE term = 'category') AS wc,
           max(coefficient) FILTER (WHERE term = 'intercept') AS b
    FROM p GROUP BY model_id
)
SELECT l.id, l.label, l.received_at, m.model_id,
       (l.temp - ct) / st AS temp_s,
       ((CASE l.out_in WHEN 'In' THEN 0.0 WHEN 'Out' THEN 1.0 END) - co) / so AS out_in_s,
       (l.category - cc) / sc AS category_s,
       b + wt * (l.temp - ct) / st
         + wo * ((CASE l.out_in WHEN 'In' THEN 0.0 WHEN 'Out' THEN 1.0 END) - co) / so
         + wc * (l.category - cc) / sc AS margin
FROM labeled_readings l, m
"""

LOGREG_PREDICT_SQL = f"""
SELECT id, model_id, CAST(CASE WHEN margin > 0 THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM ({FROZEN_MARGIN_SQL})
"""

SCALER_APPLY_SQL = f"""
SELECT id, temp_s, out_in_s, category_s FROM ({FROZEN_MARGIN_SQL}) WHERE model_id = 'lr-2026w14-b'
"""

TAG_PREDICTION_SQL = f"""
SELECT id, label, CASE WHEN margin > 0 THEN 'Normal' ELSE 'Anomalik' END AS prediction
FROM ({FROZEN_MARGIN_SQL}) WHERE model_id = 'lr-2026w22-c'
"""

MODEL_ACCURACY_SQL = f"""
SELECT model_id, count(*) AS n,
       count(*) FILTER (WHERE (CASE WHEN margin > 0 THEN 1 ELSE 0 END) = label) AS correct,
       (count(*) FILTER (WHERE (CASE WHEN margin > 0 THEN 1 ELSE 0 END) = label))::DOUBLE / count(*) AS accuracy
FROM ({FROZEN_MARGIN_SQL}) GROUP BY model_id
"""

# Disagreement of each frozen model with the label, per week (Monday start) of
# received_at; a null margin is an unscored row.
MODEL_DRIFT_SQL = f"""
WITH v AS (
    SELECT CAST(date_trunc('week', received_at) AS DATE) AS week_start, model_id, label,
           CASE WHEN margin IS NULL THEN NULL WHEN margin > 0 THEN 1 ELSE 0 END AS verdict
    FROM ({FROZEN_MARGIN_SQL})
)
SELECT week_start, model_id, count(*) AS n, count(verdict) AS n_scored,
       count(*) FILTER (WHERE verdict <> label) AS n_disagree,
       (count(*) FILTER (WHERE verdict <> label))::DOUBLE / nullif(count(verdict), 0) AS disagree_rate
FROM v GROUP BY week_start, model_id
"""
