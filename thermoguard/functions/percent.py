"""Accuracy shown as a percentage with two decimals, rounded like Python's ``%.2f``.

Python rounds the exact binary value of the double, ties to even. Spark's
``round``/``bround`` work on the shortest decimal form instead, and Java's
formatter rounds ties up, so both can differ in the last digit. Here the choice
between the two candidate cent values is made exactly with double arithmetic:
the value is split into halves of 26 bits (Veltkamp), so that multiplying by
200 is exact, and the sign of ``200 * y - (2k + 1)`` then decides. Everything
stays a JVM column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1


def percent_text(fraction: Column) -> Column:
    """``fraction * 100`` with exactly two decimals and a % sign; null for null."""
    y = fraction.cast("double") * F.lit(100.0)
    k = F.floor(y * F.lit(100.0))
    t = F.lit(_SPLITTER) * y
    hi = t - (t - y)
    lo = y - hi
    mid = k.cast("double") * F.lit(2.0) + F.lit(1.0)
    # sign of 200*y - mid, exact: (hi*200 - mid) is exact by Sterbenz near a
    # tie, lo*200 is exact, and the sign of a rounded sum is never wrong.
    rough = y * F.lit(200.0) - mid
    exact = (hi * F.lit(200.0) - mid) + lo * F.lit(200.0)
    side = F.when(F.abs(rough) > F.lit(1e-6), rough).otherwise(exact)
    up = (side > 0) | ((side == 0) & (F.pmod(k, F.lit(2)) == 1))
    cents = (k + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast("long")
    text = F.concat(
        (cents.cast("long") / 100).cast("long").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(cents, F.lit(100)).cast("string"), 2, "0"),
        F.lit("%"),
    )
    return F.when(fraction.isNull(), F.lit(None).cast("string")).otherwise(text)
