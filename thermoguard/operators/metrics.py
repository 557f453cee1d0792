"""Classification metrics over (actual, predicted) pairs.

All metrics come from one aggregation of six conditional counts, so a table of
any size is read once and only one row reaches the metric formulas. Class 0 is
the anomaly class, class 1 the normal class. A ratio with a zero denominator is
0, as in the usual classification report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoguard.functions.payload import payload_map, variant_number, variant_string
from thermoguard.functions.percent import percent_text
from thermoguard.operators.model import PREDICTION_TEXT

CLASSES = [0, 1]


def routed_pairs(messages: DataFrame) -> DataFrame:
    """(actual, predicted) from routed messages whose payload carries both.

    A pair needs a JSON object payload whose ``label`` is a number equal to 0
    or 1 and whose ``prediction`` is exactly Normal or Anomalik; other messages
    are skipped.
    """
    m = payload_map(F.col("payload"))
    label = variant_number(m["label"])
    label_is_number = F.schema_of_variant(m["label"]).rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")
    text = variant_string(m["prediction"])
    predicted = F.when(text == PREDICTION_TEXT[1], F.lit(1)).when(text == PREDICTION_TEXT[0], F.lit(0))
    actual = F.when(label_is_number & label.isin(0.0, 1.0), label.cast("int"))
    return messages.select(actual.alias("actual"), predicted.alias("predicted")).where(
        F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    )


COUNT_COLUMNS = ["n", "correct", "c00", "c01", "c10", "c11"]


def pair_count_aggs(where: Column | None = None, suffix: str = "") -> list[Column]:
    """The six counts every metric is built from, over the pairs where ``where`` holds.

    ``n`` is the number of pairs, ``correct`` those with actual = predicted and
    ``cAP`` those with actual A and predicted P.
    """
    a, p = F.col("actual"), F.col("predicted")
    keep = F.lit(True) if where is None else where

    def n(cond: Column) -> Column:
        return F.sum(F.coalesce(keep & cond, F.lit(False)).cast("long"))

    conds = {
        "n": F.lit(True),
        "correct": a == p,
        "c00": (a == 0) & (p == 0),
        "c01": (a == 0) & (p == 1),
        "c10": (a == 1) & (p == 0),
        "c11": (a == 1) & (p == 1),
    }
    return [n(cond).alias(name + suffix) for name, cond in conds.items()]


def _counts(pairs: DataFrame, by: list[str]) -> DataFrame:
    aggs = pair_count_aggs()
    if by:
        return pairs.groupBy(*by).agg(*aggs)
    return pairs.agg(*aggs)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("long"))


def accuracy(pairs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n pairs, correct pairs and their share (null when there are none)."""
    by = by or []
    return accuracy_of_counts(_counts(pairs, by), by)


def accuracy_of_counts(c: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``accuracy`` from a table of the six counts (see ``pair_count_aggs``)."""
    by = by or []
    return c.select(
        *by,
        _zero("n").alias("n"),
        _zero("correct").alias("correct"),
        F.try_divide(_zero("correct").cast("double"), _zero("n")).alias("accuracy"),
    )


def accuracy_percent(pairs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Accuracy as text: a percentage with two decimals, ties to even."""
    by = by or []
    return accuracy(pairs, by).select(*by, percent_text(F.col("accuracy")).alias("accuracy_text"))


def confusion_matrix(pairs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Four rows per group, (actual, predicted, n), empty cells kept as 0."""
    by = by or []
    return confusion_of_counts(_counts(pairs, by), by)


def confusion_of_counts(c: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``confusion_matrix`` from a table of the six counts."""
    by = by or []
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), _zero(f"c{a}{p}").alias("n"))
            for a in CLASSES
            for p in CLASSES
        ]
    )
    return c.select(*by, F.inline(cells))


def classification_report(pairs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy and averages.

    Class rows are named ``0`` and ``1`` and appear when the class occurs as
    actual or predicted. Row ``accuracy`` has f1 = accuracy and support n;
    ``macro avg`` and ``weighted avg`` average the class rows plainly and by
    support, with support n.
    """
    by = by or []
    return report_of_counts(_counts(pairs, by), by)


def report_of_counts(c: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``classification_report`` from a table of the six counts."""
    by = by or []
    n = _zero("n").cast("double")

    def ratio(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    cls = {}
    for k in CLASSES:
        other = 1 - k
        tp = _zero(f"c{k}{k}")
        pred = tp + _zero(f"c{other}{k}")
        act = tp + _zero(f"c{k}{other}")
        precision = ratio(tp, pred)
        recall = ratio(tp, act)
        f1 = ratio(F.lit(2.0) * precision * recall, precision + recall)
        present = (pred + act) > 0
        cls[k] = (precision, recall, f1, act, present)

    n_present = sum(F.when(cls[k][4], F.lit(1)).otherwise(F.lit(0)) for k in CLASSES)

    def macro(i: int) -> Column:
        total = sum(F.when(cls[k][4], cls[k][i]).otherwise(F.lit(0.0)) for k in CLASSES)
        return ratio(total, n_present)

    def weighted(i: int) -> Column:
        total = sum(cls[k][i] * cls[k][3] for k in CLASSES)
        return ratio(total, n)

    rows = []
    for k in CLASSES:
        precision, recall, f1, support, present = cls[k]
        rows.append(
            F.struct(
                F.lit(str(k)).alias("row"),
                precision.alias("precision"),
                recall.alias("recall"),
                f1.alias("f1"),
                support.cast("long").alias("support"),
                present.alias("_keep"),
            )
        )
    rows.append(
        F.struct(
            F.lit("accuracy").alias("row"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            ratio(_zero("correct"), n).alias("f1"),
            _zero("n").alias("support"),
            F.lit(True).alias("_keep"),
        )
    )
    rows.append(
        F.struct(
            F.lit("macro avg").alias("row"),
            macro(0).alias("precision"),
            macro(1).alias("recall"),
            macro(2).alias("f1"),
            _zero("n").alias("support"),
            F.lit(True).alias("_keep"),
        )
    )
    rows.append(
        F.struct(
            F.lit("weighted avg").alias("row"),
            weighted(0).alias("precision"),
            weighted(1).alias("recall"),
            weighted(2).alias("f1"),
            _zero("n").alias("support"),
            F.lit(True).alias("_keep"),
        )
    )
    return c.select(*by, F.inline(F.array(*rows))).where("_keep").drop("_keep")


# Reference SQL (DuckDB) for the pairs of routed messages, over a view named
# routed_messages. A pair needs a numeric label equal to 0 or 1 and a
# prediction of exactly Normal or Anomalik.
ROUTED_PAIRS_SQL = """
WITH j AS (
    SELECT CASE WHEN json_valid(decode(payload)) AND json_type(decode(payload)) = 'OBJECT'
                THEN decode(payload) END AS p
    FROM routed_messages
),
f AS (
    SELECT CASE WHEN json_type(p, '$.label') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                 AND CAST(json_extract(p, '$.label') AS DOUBLE) IN (0, 1)
                THEN CAST(CAST(json_extract(p, '$.label') AS DOUBLE) AS INTEGER) END AS actual,
           CASE WHEN json_type(p, '$.prediction') = 'VARCHAR' THEN
                CASE json_extract_string(p, '$.prediction') WHEN 'Normal' THEN 1 WHEN 'Anomalik' THEN 0 END
           END AS predicted
    FROM j
)
SELECT actual, predicted FROM f WHERE actual IS NOT NULL AND predicted IS NOT NULL
"""

ACCURACY_SQL = f"""
WITH pairs AS ({ROUTED_PAIRS_SQL})
SELECT count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE actual = predicted))::DOUBLE / count(*) END AS accuracy
FROM pairs
"""

CONFUSION_MATRIX_SQL = f"""
WITH pairs AS ({ROUTED_PAIRS_SQL}),
grid AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) t(a), (VALUES (0), (1)) u(p))
SELECT g.actual, g.predicted, count(pairs.actual) AS n
FROM grid g LEFT JOIN pairs ON pairs.actual = g.actual AND pairs.predicted = g.predicted
GROUP BY g.actual, g.predicted
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH pairs AS ({ROUTED_PAIRS_SQL}),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS correct FROM pairs),
cls AS (
    SELECT c,
           count(*) FILTER (WHERE actual = c AND predicted = c) AS tp,
           count(*) FILTER (WHERE predicted = c) AS pred,
           count(*) FILTER (WHERE actual = c) AS act
    FROM (VALUES (0), (1)) v(c), pairs
    GROUP BY c
),
allc AS (SELECT v.c, coalesce(tp, 0) AS tp, coalesce(pred, 0) AS pred, coalesce(act, 0) AS act
         FROM (VALUES (0), (1)) v(c) LEFT JOIN cls ON cls.c = v.c),
m AS (
    SELECT c,
           CASE WHEN pred = 0 THEN 0.0 ELSE tp::DOUBLE / pred END AS precision,
           CASE WHEN act = 0 THEN 0.0 ELSE tp::DOUBLE / act END AS recall,
           act AS support, pred + act > 0 AS present
    FROM allc
),
m2 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                      ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT CAST(c AS VARCHAR) AS "row", precision, recall, f1, support FROM m2 WHERE present
UNION ALL
SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE correct::DOUBLE / n END, n FROM tot
UNION ALL
SELECT 'macro avg',
       coalesce(avg(precision) FILTER (WHERE present), 0.0),
       coalesce(avg(recall) FILTER (WHERE present), 0.0),
       coalesce(avg(f1) FILTER (WHERE present), 0.0),
       (SELECT n FROM tot)
FROM m2
UNION ALL
SELECT 'weighted avg',
       CASE WHEN (SELECT n FROM tot) = 0 THEN 0.0 ELSE sum(precision * support) / (SELECT n FROM tot) END,
       CASE WHEN (SELECT n FROM tot) = 0 THEN 0.0 ELSE sum(recall * support) / (SELECT n FROM tot) END,
       CASE WHEN (SELECT n FROM tot) = 0 THEN 0.0 ELSE sum(f1 * support) / (SELECT n FROM tot) END,
       (SELECT n FROM tot)
FROM m2
"""

FORMAT_PERCENT_SQL = f"""
SELECT CASE WHEN n = 0 THEN NULL ELSE printf('%.2f%%', (correct::DOUBLE / n) * 100) END AS accuracy_text
FROM ({ACCURACY_SQL})
"""
