"""The exact, seeded train/test split."""

import math

from pyspark.sql import functions as F

from thermoguard.operators import split as S
from thermoguard.sources.tables import LABELED_READINGS, read_table


def test_split_size_is_exact_and_stable(spark, small_dir):
    labeled = read_table(spark, small_dir, LABELED_READINGS)
    n = labeled.count()
    first = S.assign_split(labeled)
    counts = dict(first.groupBy("split").count().collect())
    assert counts["test"] == math.ceil(n / 5)
    assert counts["train"] == n - counts["test"]
    a = sorted(r["id"] for r in first.where("split = 'test'").select("id").collect())
    b = sorted(r["id"] for r in S.assign_split(read_table(spark, small_dir, LABELED_READINGS)).where("split = 'test'").select("id").collect())
    assert a == b


def test_split_with_copies(spark):
    # Many identical rows: only how many copies go to test matters.
    rows = [("same", 1.0)] * 500 + [(f"k{i}", float(i)) for i in range(1500)]
    df = spark.createDataFrame(rows, "id string, x double").repartition(7)
    out = S.assign_split(df, test_fraction="0.2", seed=3)
    counts = dict(out.groupBy("split").count().collect())
    assert counts["test"] == 400
    assert out.count() == 2000
    # The result is the whole input, each row once.
    assert sorted(tuple(r) for r in out.drop("split").collect()) == sorted(rows)


def test_kth_key_brute_force(spark):
    df = S.with_order_keys(spark.range(0, 300).withColumn("v", F.col("id") % 7), seed=11)
    keys = sorted(tuple(r) for r in df.select(S.HASH_COL, S.POS_COL).collect())
    for k in (0, 1, 57, 150, 299):
        assert S.kth_key(df, [S.HASH_COL, S.POS_COL], k, 300) == keys[k]
    assert S.kth_key(df, [S.HASH_COL, S.POS_COL], 300, 300) is None


def test_test_size():
    assert S.test_size(0) == 0
    assert S.test_size(1) == 1
    assert S.test_size(10) == 2
    assert S.test_size(11) == 3
