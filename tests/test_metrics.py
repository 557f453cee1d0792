"""Classification metrics against a plain-Python computation."""

import random

import pytest

from thermoguard.operators import metrics as MET


def plain_report(pairs):
    n = len(pairs)
    rows = {}
    for k in (0, 1):
        tp = sum(1 for a, p in pairs if a == k and p == k)
        pred = sum(1 for _, p in pairs if p == k)
        act = sum(1 for a, _ in pairs if a == k)
        if pred + act == 0:
            continue
        prec = tp / pred if pred else 0.0
        rec = tp / act if act else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        rows[str(k)] = (prec, rec, f1, act)
    correct = sum(1 for a, p in pairs if a == p)
    rows["accuracy"] = (None, None, correct / n, n)
    classes = [rows[k] for k in ("0", "1") if k in rows]
    rows["macro avg"] = tuple(sum(c[i] for c in classes) / len(classes) for i in range(3)) + (n,)
    rows["weighted avg"] = tuple(sum(c[i] * c[3] for c in classes) / n for i in range(3)) + (n,)
    return rows


@pytest.mark.parametrize("seed,n,only", [(1, 500, None), (2, 37, None), (3, 20, 1)])
def test_report_confusion_accuracy(spark, seed, n, only):
    rng = random.Random(seed)
    pairs = [
        (only if only is not None else rng.randint(0, 1), rng.randint(0, 1) if only is None else only)
        for _ in range(n)
    ]
    df = spark.createDataFrame(pairs, "actual int, predicted int")
    want = plain_report(pairs)
    got = {r["row"]: r for r in MET.classification_report(df).collect()}
    assert set(got) == set(want)
    for k, (prec, rec, f1, support) in want.items():
        assert got[k]["f1"] == pytest.approx(f1)
        assert got[k]["support"] == support
        if prec is not None:
            assert got[k]["precision"] == pytest.approx(prec)
            assert got[k]["recall"] == pytest.approx(rec)

    cells = {(r["actual"], r["predicted"]): r["n"] for r in MET.confusion_matrix(df).collect()}
    assert cells == {(a, p): sum(1 for x in pairs if x == (a, p)) for a in (0, 1) for p in (0, 1)}

    acc = MET.accuracy(df).first()
    assert acc["n"] == n and acc["accuracy"] == pytest.approx(want["accuracy"][2])


def test_routed_pairs_skip_unusable_messages(spark):
    # Routed payloads made up for this test.
    rows = [
        (b'{"label": 1, "prediction": "Normal"}',),
        (b'{"label": 0, "prediction": "Normal"}',),
        (b'{"label": 0.0, "prediction": "Anomalik"}',),
        (b'{"label": "1", "prediction": "Normal"}',),
        (b'{"label": 2, "prediction": "Normal"}',),
        (b'{"label": 1, "prediction": "normal"}',),
        (b'{"prediction": "Normal"}',),
        (b"oops",),
    ]
    df = spark.createDataFrame(rows, "payload binary")
    got = sorted(tuple(r) for r in MET.routed_pairs(df).collect())
    assert got == [(0, 0), (0, 1), (1, 1)]


def test_accuracy_of_no_pairs_is_null(spark):
    df = spark.createDataFrame([], "actual int, predicted int")
    acc = MET.accuracy(df).first()
    assert acc["n"] == 0 and acc["accuracy"] is None
