"""Approximate nearest neighbours with a permutation index.

A few vectors serve as pivots. Every vector is represented by the order in which it
sees them, nearest first, and posted in the inverted files of its first few pivots. A
query opens the files of its own first pivots, ranks what it finds by the footrule
distance between the two orders (how far pivots are displaced in total), and
compares the better part of each file by inner product.

Of equal vectors, only the smallest ids can be among the nearest, so only those are
indexed, and equal queries are searched once. Long files are split into blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoguard.llm.storage import stored, table

BLOCK = 4096


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without rows that have no id or no direction.

    Vectors that are null, all zero, or hold null or non-finite components go.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _usual_length(vectors: DataFrame) -> int:
    sizes = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return sizes["n"] if sizes else 0


def _search(queries: pd.DataFrame, posted: pd.DataFrame, k: int, share: float, place: np.dtype) -> pd.DataFrame:
    """The ``k`` nearest posted vectors of each query in one block of an inverted file.

    ``place`` is the type of the numbers in ``places``.
    """
    if not len(queries) or not len(posted):
        return pd.DataFrame({"query": [], "vec_id": [], "score": []})
    posted = posted.sort_values("vec_id")
    ids, vectors = posted["vec_id"].to_numpy(), np.stack(posted["embedding"]).astype(np.float64)
    places = np.stack(posted["places"].map(lambda b: np.frombuffer(b, dtype=place)))
    total = np.min_scalar_type(places.shape[1] ** 2 // 2)
    most = max(min(k, len(ids)), int(np.ceil(share * len(ids))))
    found_ids, found_scores = [], []
    for vector, own in zip(queries["embedding"], queries["places"], strict=True):
        # |a - b| = a + b - 2 min(a, b), and the places of every order have the same sum:
        # the footrule is least where the smaller places sum up to most.
        smaller = np.minimum(places, np.frombuffer(own, dtype=place)).sum(axis=1, dtype=total)
        near = np.flatnonzero(smaller >= np.partition(smaller, -most)[-most])
        scores = (vectors[near] * np.asarray(vector, dtype=np.float64)).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        found_ids.append(ids[near][best])
        found_scores.append(scores[best])
    # One frame for all queries: making one for each takes as long as the search.
    keys = np.repeat(queries["query"].to_numpy(), [len(x) for x in found_ids])
    return pd.DataFrame({"query": keys, "vec_id": np.concatenate(found_ids), "score": np.concatenate(found_scores)})


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, *, k: int = 20, pivots: int = 256, posted: int = 8, probed: int = 48, share: float = 0.25
) -> DataFrame:
    """(query_id, rank, vec_id, score) for each row of ``queries``, nearest first.

    Both tables have vec_id and embedding; see ``usable_vectors`` for the rows that
    take part. Those of another length than most of ``vectors`` don't. ``score`` is the inner product; ties go to the smaller vec_id, and a query
    never finds its own id. Each vector is posted under its first ``posted`` of the
    ``pivots``, each query opens ``probed`` files and compares the ``share`` of each that
    is nearest by footrule. More of any of these finds more of the true neighbours.
    """
    spark = vectors.sparkSession
    rows = stored(usable_vectors(vectors), "neighbours")
    usual = F.size("embedding") == _usual_length(rows)
    rows = rows.where(usual)
    asked = stored(usable_vectors(queries).where(usual), "neighbours")
    chosen = rows.select("embedding").distinct().orderBy(F.xxhash64("embedding"), "embedding").limit(pivots).collect()
    centres = np.array([r["embedding"] for r in chosen], dtype=np.float64)
    shared = spark.sparkContext.broadcast(centres)
    place = np.min_scalar_type(pivots - 1)

    def permutation(first: int) -> Column:
        """The ``first`` pivots of a vector, nearest first, and the place of every pivot."""

        @F.pandas_udf("first array<int>, places binary")
        def ranked(batch: pd.Series) -> pd.DataFrame:
            found = np.stack(batch).astype(np.float64) @ shared.value.T if len(batch) else np.zeros((0, 0))
            order = np.argsort(-found, axis=1, kind="stable")
            places = np.argsort(order, axis=1, kind="stable").astype(place)
            return pd.DataFrame({"first": list(order[:, :first].astype(np.int32)), "places": [p.tobytes() for p in places]})

        return ranked("embedding")

    # By hash first, so that sorting hardly ever has to compare whole vectors.
    copies = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    indexed = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    distinct = stored(asked.groupBy("embedding").agg(F.min("vec_id").alias("query")), "neighbours")
    blocks = -(-rows.count() * posted // (max(1, len(chosen)) * BLOCK)) or 1

    files = indexed.withColumn("p", permutation(posted)).select(
        F.explode("p.first").alias("pivot"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "embedding", F.col("p.places").alias("places")
    )
    opened = (
        distinct.withColumn("p", permutation(probed))
        .select(F.explode("p.first").alias("pivot"), "query", "embedding", F.col("p.places").alias("places"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return _search(a, b, k + 1, share, place)

    found = opened.groupBy("pivot", "block").cogroup(files.groupBy("pivot", "block")).applyInPandas(search, "query long, vec_id long, score double")
    lists = found.distinct().groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("found"))
    answers = distinct.join(lists, "query").select("embedding", F.slice("found", 1, k + 1).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.withColumnRenamed("vec_id", "query_id")
        .join(answers, "embedding")
        .select("query_id", F.posexplode(others).alias("rank", "x"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("x.vec_id").alias("vec_id"), (-F.col("x.far")).alias("score"))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, sought among all rows."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
