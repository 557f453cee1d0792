"""The texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from thermoguard.llm.toxicity import document_toxicity, fit_toxicity_model, score_toxicity


def test_pairs_count_together(frame):
    """Only both words together are toxic, which no sum of separate weights can tell."""
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        filler = " ".join(rng.choice(["river", "table", "window", "garden", "music"]) for _ in range(8))
        rows.append((i, f"{filler} {'zorblax ' * a}{filler} {'quimfen' * b}", int(a and b), "x"))
    docs = frame(rows, "doc_id long, text string, toxic int, score string")
    found = score_toxicity(docs, fit_toxicity_model(docs, docs.where("doc_id % 2 = 0")), threshold=0.5).where("doc_id % 2 = 1")
    assert found.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.97


def test_words_that_tell_nothing_alone(frame):
    """One of two words is toxic, but both or neither are not: each is as common in toxic texts as in others."""
    rng = random.Random(5)
    rows = []
    for i in range(1600):
        a, b = i // 2 % 2 == 1, i // 4 % 2 == 1
        filler = " ".join(rng.choice(["river", "table", "window", "garden", "music"]) for _ in range(8))
        rows.append((i, f"{filler} {'zorblax ' * a}{filler} {'quimfen' * b}", int(a != b)))
    docs = frame(rows, "doc_id long, text string, toxic int")
    found = score_toxicity(docs, fit_toxicity_model(docs, docs.where("doc_id % 2 = 0")), threshold=0.5).where("doc_id % 2 = 1")
    assert found.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.97


def test_odd_rows_and_missing_labels(frame):
    rows = [(1, None, 1), (2, "", 0), (3, "a b", None), (4, "word " * 40_000, 0)]
    docs = frame(rows, "doc_id long, text string, toxic int")
    for learned in (docs, docs.where("false")):
        got = score_toxicity(docs, fit_toxicity_model(docs, learned)).collect()
        assert len(got) == 4 and all(0 <= r["score"] < 0.7 and r["predicted"] == 0 for r in got)
    assert score_toxicity(docs.where("false"), fit_toxicity_model(docs, docs)).count() == 0


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = found.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share"))
    shares = {r["toxic"]: r["share"] for r in right.collect()}
    assert shares[1] > 0.9 and shares[0] > 0.98, shares
