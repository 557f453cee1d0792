"""Toxicity scores from a factorization machine over hashed terms.

Terms are runs of five characters of the lower-cased text, with everything but
letters folded into single spaces, so that inflected and disguised forms of a word
share terms. A chosen term counts twice: for being there at all, and for how dense
it is, since a word that harms in every sentence may be harmless once. A factorization
machine gives each term a weight and a short vector; the inner products of the vectors
let two terms count together, such as an insult and the group that it is aimed at, where
neither says much alone. Terms are therefore chosen both for what they tell by themselves
and for what they tell in pairs.

The model is fitted on a bounded number of labeled texts. Scoring reads each whole
text once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.llm.language_id import is_held_out
from thermoguard.llm.storage import stored, table

TERM = 5
BUCKETS = 1 << 24
# A term that makes up one in this many counts as dense.
DENSE = 400
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def terms(text: str | None) -> np.ndarray:
    """Buckets of the text's terms, with repeats."""
    letters = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    c = np.frombuffer(f" {letters} ".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    n = len(c) - TERM + 1
    if n < 1:
        return np.zeros(0, dtype=np.int32)
    h = np.zeros(n, dtype=np.uint64)
    for i in range(TERM):
        h = (h ^ c[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return (h & np.uint64(BUCKETS - 1)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """``buckets`` are the chosen terms; ``weights`` and ``vectors`` belong to their features."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_margin(features, self.bias, self.weights, self.vectors), -60, 60)))


def features_of(texts: Iterable[str | None], buckets: np.ndarray) -> np.ndarray:
    """A row for each text: for each bucket, whether it is present, then its density (0 to 1)."""
    place = np.full(BUCKETS, len(buckets), dtype=np.int16)
    place[buckets] = np.arange(len(buckets))
    rows = []
    for text in texts:
        found = terms(text)
        counts = np.bincount(place[found], minlength=len(buckets) + 1)[:-1]
        rows.append(np.concatenate([counts > 0, np.minimum(1, counts * DENSE / max(1, len(found)))]))
    return np.array(rows, dtype=np.float64).reshape(len(rows), 2 * len(buckets))


def _margin(x: np.ndarray, bias: float, weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return bias + x @ weights + 0.5 * ((x @ vectors) ** 2 - x @ vectors**2).sum(axis=1)


def _choose(found: list[np.ndarray], toxic: np.ndarray, most: int) -> np.ndarray:
    """The terms whose share among toxic texts stands out most from that among others."""
    counts = []
    for label in (1, 0):
        own = [f for f, y in zip(found, toxic, strict=True) if y == label]
        counts.append(np.unique(np.concatenate([*own, np.zeros(0, np.int32)]), return_counts=True))
    (terms_1, n_1), (terms_0, n_0) = counts
    at = np.minimum(np.searchsorted(terms_0, terms_1), max(len(terms_0) - 1, 0))
    n_0 = np.where(terms_0[at] == terms_1, n_0[at], 0) if len(terms_0) else np.zeros(len(terms_1))
    p_1, p_0 = n_1 / max(1, toxic.sum()), n_0 / max(1, (1 - toxic).sum())
    pooled = (n_1 + n_0 + 1) / (len(toxic) + 2)
    z = (p_1 - p_0) / np.sqrt(pooled * (1 - pooled) * (1 / max(1, toxic.sum()) + 1 / max(1, (1 - toxic).sum())))
    z[(n_1 < 2) | (z < 3)] = 0
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(terms_1[best[z[best] > 0]])


def _choose_pairs(found: list[np.ndarray], toxic: np.ndarray, chosen: np.ndarray, most: int, frequent: int) -> np.ndarray:
    """Terms that tell something in pairs only, besides the ``chosen`` ones.

    Two terms do if they go together more, or less, in toxic texts than in others: their
    covariance differs by over 7 standard errors. All pairs of the ``frequent`` terms that
    divide the texts most evenly are compared.
    """
    every, counts = np.unique(np.concatenate([*found, np.zeros(0, np.int32)]), return_counts=True)
    if not len(every):
        return chosen[:0]
    usual = np.sort(every[np.argsort(-counts * (len(found) - counts), kind="stable")[:frequent]])
    x = np.zeros((len(found), len(usual)), dtype=np.float32)
    for row, own in zip(x, found, strict=True):
        at = np.minimum(np.searchsorted(usual, own), len(usual) - 1)
        row[at[usual[at] == own]] = 1
    difference, variance = 0, 0
    for sign, own in ((1, x[toxic == 1]), (-1, x[toxic == 0])):
        n = max(1, len(own))
        p, both = own.sum(axis=0) / n, own.T @ own / n
        covariance = both - np.outer(p, p)
        # The mean of the squared products of two centered columns of zeros and ones.
        squares = np.outer(1 - 2 * p, 1 - 2 * p) * both + np.outer(p - 2 * p * p, p * p) + np.outer(p * p, p - 2 * p * p) + np.outer(p * p, p * p)
        difference = difference + sign * covariance
        variance = variance + (np.maximum(0, squares - covariance**2) + 0.05) / n
    z = np.triu(np.abs(difference) / np.sqrt(variance), 1).ravel()
    strong = np.flatnonzero(z > 7)
    pairs = strong[np.argsort(-z[strong], kind="stable")]
    terms_in_order = usual[np.stack(np.divmod(pairs, len(usual)), axis=1).ravel()]
    new = terms_in_order[~np.isin(terms_in_order, chosen)]
    return new[np.sort(np.unique(new, return_index=True)[1])][:most]


def _fit(x: np.ndarray, y: np.ndarray, factors: int, rounds: int, decay: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Logistic loss with equal weight for both classes, minimised by Adam over all rows."""
    rng = np.random.default_rng(7)
    n = x.shape[1]
    p = np.concatenate([[0.0], np.zeros(n), rng.normal(0, 0.05, n * factors)])
    cost = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    m, v = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, rounds + 1):
        w, vec = p[1 : n + 1], p[n + 1 :].reshape(n, factors)
        error = cost * (1 / (1 + np.exp(-np.clip(_margin(x, p[0], w, vec), -60, 60))) - y)
        by_vec = x.T @ (error[:, None] * (x @ vec)) - (x.T @ error)[:, None] * vec
        g = np.concatenate([[error.sum()], x.T @ error + decay * w, (by_vec + decay * vec).ravel()])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return float(p[0]), p[1 : n + 1], p[n + 1 :].reshape(n, factors)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, texts_per_label: int = 3000, most_terms: int = 256, most_paired: int = 64, frequent: int = 2048, factors: int = 6
) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) calls 0 or 1.

    About ``texts_per_label`` documents of each label are used, picked by a hash of
    their ids; so few ids can be sent to every task. The machine gets up to ``most_terms``
    terms that tell toxic texts from others alone, and up to ``most_paired`` that only do so
    in pairs, out of the ``frequent`` terms whose pairs are compared. Rows with a null teach nothing. If
    a label has no texts, every text gets the score of the other.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    sizes = dict(map(tuple, labels.groupBy("toxic").count().collect()))
    share = F.when(F.col("toxic") == 1, texts_per_label / sizes.get(1, 1)).otherwise(texts_per_label / sizes.get(0, 1))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    sample = stored(texts.join(F.broadcast(picked), "doc_id").select("text", "toxic"), "toxicity")

    @F.pandas_udf("binary")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(terms(t)).tobytes() for t in texts], dtype=object)

    rows = sample.select("toxic", distinct_terms("text").alias("terms")).collect()  # near twice texts_per_label
    toxic = np.array([r["toxic"] for r in rows], dtype=np.int64)
    found = [np.frombuffer(r["terms"], dtype=np.int32) for r in rows]
    buckets = _choose(found, toxic, most_terms)
    buckets = np.sort(np.concatenate([buckets, _choose_pairs(found, toxic, buckets, most_paired, frequent)]))
    if not len(buckets):
        bias = 20.0 if len(toxic) and toxic.all() else -20.0
        return ToxicityModel(buckets, bias, np.zeros(0), np.zeros((0, factors)))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([row.astype(np.float32).tobytes() for row in features_of(texts, buckets)], dtype=object)

    rows = sorted((bytes(r["x"]), r["toxic"]) for r in sample.select(features("text").alias("x"), "toxic").collect())
    x = np.array([np.frombuffer(r[0], dtype=np.float32) for r in rows], dtype=np.float64)
    return ToxicityModel(buckets, *_fit(x, np.array([r[1] for r in rows]), factors, rounds=300, decay=2e-4))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``threshold``).

    Columns with these names are replaced. Null and empty texts score like a text
    without any telling term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        for texts in batches:
            parts = (texts.iloc[at : at + 1024] for at in range(0, len(texts), 1024))
            yield pd.Series(np.concatenate([*(m.score(features_of(part, m.buckets)) for part in parts), np.zeros(0)]))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is kept from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", is_held_out(1, 3))
    labels = table(spark, data_dir, "labels").where(~is_held_out(1, 3))
    return score_toxicity(docs, fit_toxicity_model(docs, labels)).select("doc_id", "held_out", "score", "predicted")
