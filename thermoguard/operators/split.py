"""Seeded, exactly sized train/test split without a global sort.

Each row gets an order key: a seeded 64-bit hash of its content, then its scan
position to tell identical rows apart. The test side is the ``ceil(n * f)``
rows with the smallest keys. The cut is found by radix selection: a histogram
of the next 16 key bits over the rows still in question (an aggregation with at
most 65,536 groups, combined map-side), narrowing until one row is left. At 10^12 rows that takes three or four light passes, and
no step sends the table, or any hot group of identical rows, to one task.

Identical rows share a hash, so the scan position decides among them only
which copies go to test, never how many; the split is therefore the same
multiset of rows on every run over the same input.

The rows are stored with their keys in a fresh folder of the session's shared checkpoint
directory. The passes read only the two key columns (16 bytes a row), and the stored rows
are labeled, so a scan position means the same row in every pass, however the cluster cuts
its files.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoguard.workspace import new_run_dir

HASH_COL = "_split_hash"
POS_COL = "_split_pos"
DIGIT_BITS = 16
DIGITS_PER_KEY = 64 // DIGIT_BITS


def with_order_keys(df: DataFrame, seed: int = 42) -> DataFrame:
    """Add the seeded content hash and the scan position of each row."""
    content = [F.col(f"`{c}`") for c in df.columns]
    return df.select(
        "*",
        F.xxhash64(F.lit(seed), *content).alias(HASH_COL),
        F.monotonically_increasing_id().alias(POS_COL),
    )


def _digit(key: Column, level: int) -> Column:
    """The ``level``-th 16-bit digit of a signed 64-bit key, top digit signed."""
    shift = 64 - DIGIT_BITS * (level + 1)
    if level == 0:
        return F.shiftright(key, shift)
    return F.shiftright(key, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def kth_key(df: DataFrame, keys: list[str], k: int, n: int) -> tuple[int, ...] | None:
    """The k-th smallest key tuple (0-based, lexicographic, signed), or None if k >= n.

    Exactly k rows of ``df`` have a key tuple smaller than the result, provided
    the tuples are unique.
    """
    if k >= n:
        return None
    cond = F.lit(True)
    remaining, in_range = k, n
    for key in keys:
        for level in range(DIGITS_PER_KEY):
            if in_range == 1:
                return tuple(df.where(cond).select(*keys).first())
            digit = _digit(F.col(key), level)
            hist = sorted(
                (r["d"], r["count"]) for r in df.where(cond).groupBy(digit.alias("d")).count().collect()
            )
            before = 0
            for d, c in hist:
                if remaining < before + c:
                    break
                before += c
            remaining -= before
            in_range = c
            cond = cond & (digit == F.lit(d))
    return tuple(df.where(cond).select(*keys).first())


def _less_than(keys: list[str], threshold: tuple[int, ...]) -> Column:
    """Lexicographic ``keys < threshold``."""
    expr = None
    for i in reversed(range(len(keys))):
        here = F.col(keys[i]) < F.lit(threshold[i])
        expr = here if expr is None else here | ((F.col(keys[i]) == F.lit(threshold[i])) & expr)
    return expr


def test_size(n: int, test_fraction: Fraction | float | str = Fraction(1, 5)) -> int:
    """ceil(n * fraction), computed exactly."""
    frac = Fraction(str(test_fraction)) if not isinstance(test_fraction, Fraction) else test_fraction
    return math.ceil(n * frac)


def assign_split(
    df: DataFrame,
    test_fraction: Fraction | float | str = Fraction(1, 5),
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split_col`` = 'test' for exactly ceil(n * fraction) rows, else 'train'.
    """
    keys = [HASH_COL, POS_COL]
    rows_dir = f"{new_run_dir(df.sparkSession, 'split')}/rows"
    keyed = with_order_keys(df, seed)
    keyed.write.parquet(rows_dir)
    rows = df.sparkSession.read.schema(keyed.schema).parquet(rows_dir)
    n = rows.count()
    k = test_size(n, test_fraction)
    threshold = kth_key(rows.select(*keys), keys, k, n)
    is_test = F.lit(True) if threshold is None else _less_than(keys, threshold)
    return rows.withColumn(split_col, F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop(*keys)
