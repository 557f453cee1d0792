"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Two fingerprints within the bit distance always agree on all bits of at least one
mask: bit positions get vectors of ``distance + 1`` bits, and each non-zero vector
makes the mask of the positions whose own vector has an odd overlap with it. Any
``distance`` positions miss at least one mask entirely. So pairs are only sought
among fingerprints that share a masked value, and none is missed.

Inside such a bucket no pairs are listed. Each fingerprint is posted under every
value reached by flipping up to half the distance of its unmasked bits. Fingerprints
posted under one value are within the distance of each other, and there are few of
them whatever the bucket's size, so each is linked to the smallest one.

Equal fingerprints are folded into one before any of this, so a document copied
many times costs no more than two copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoguard.llm.components import connected_components
from thermoguard.llm.storage import stored, table

BITS = 64
SEED = 42
_CHUNK = 1 << 16


def simhash(text: bytes | None, words_per_shingle: int) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space, and a bit is set when
    more than half of the shingles' hashes have it. Without words it is zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words_per_shingle, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK], strict=True)])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, BITS // 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(starts)).view(">i8")[0])


def covering_masks(distance: int) -> list[int]:
    """Masks such that any two values within ``distance`` bits agree on one of them."""
    codes = [i % (2 ** (distance + 1) - 1) + 1 for i in range(BITS)]
    return [
        sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
        for v in range(1, 2 ** (distance + 1))
    ]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _flips(mask: int, most: int) -> list[int]:
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [_signed(sum(1 << i for i in c)) for n in range(most + 1) for c in combinations(free, n)]


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) between ids of ``fingerprints`` (id, fingerprint), which has each value once.

    Two ids are joined by a path of edges just when a chain of fingerprints, each
    within ``distance`` bits of the next, leads from one to the other.
    """
    if distance % 2:
        raise ValueError(f"distance must be even, not {distance}")
    masks = covering_masks(distance)
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks)])
    posted = fingerprints.select("id", "fingerprint", F.inline(keys))
    shared = posted.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    flips = F.array(*[F.array(*map(F.lit, _flips(m, distance // 2))) for m in masks])
    reached = posted.join(shared, ["table", "key"]).select(
        "id", F.explode(F.transform(F.get(flips, F.col("table")), lambda x: x.bitwiseXOR(F.col("fingerprint")))).alias("value")
    )
    smallest = F.min("id").over(Window.partitionBy("value"))
    return reached.select(F.col("id").alias("a"), smallest.alias("b")).where("a > b").distinct()


def near_duplicates(docs: DataFrame, *, words_per_shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    ``fingerprint`` is a signed 64-bit number; ``component_id`` is the smallest doc_id
    that can be reached over fingerprints at most ``distance`` bits apart. Null and
    empty texts, and texts of white space, have fingerprint 0 and are linked like any
    other. Rows without a doc_id are kept and belong to their fingerprint's component.
    """

    @F.pandas_udf("long")
    def fingerprint_of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    marked = stored(docs.select("doc_id", fingerprint_of(F.col("text").cast("binary")).alias("fingerprint")), "simhash")
    firsts = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash")
    components = connected_components(linked_fingerprints(firsts.where("id IS NOT NULL"), distance))
    classes = firsts.join(components, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
