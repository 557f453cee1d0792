"""Language identification by nearest centroids of TF-IDF n-gram vectors.

A text becomes a vector of hashed letter bigrams and trigrams, weighted by
inverse document frequency and normalised to length one. Each language is
described by several centroids, found by clustering a bounded number of its
texts, so that different kinds of writing in one language each have their own.
A text gets the language of the centroid with the highest cosine; when even that
centroid is too far away, the text is marked as rejected.

Null texts and texts without a letter get ``und``, score 0, and are rejected.
Languages that are null teach nothing. With nothing to learn from, every text
gets ``und``, and those with letters are kept. Ties go to the language that sorts first.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.llm.storage import table

BUCKETS = 4096
UNDETERMINED = "und"
# Cosines grow with the square root of a text's distinct n-grams, until it has about so many.
ENOUGH_NGRAMS = 100
# Whether each code point is a letter; numbers such as ² and ½ are none.
_IS_LETTER = np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` has a row for each entry of ``languages``; rows have length one."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    idf: np.ndarray


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed letter bigrams and trigrams, or None without a letter."""
    c = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _IS_LETTER[c]
    if not letter.any():
        return None
    # Each run of other characters becomes one space, also at both ends.
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    c = np.where(letter, c, np.uint32(ord(" ")))[kept]
    pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(5) + c[2:] * np.uint32(0xC2B2AE35)
    hashed = np.concatenate([pairs, triples])
    return np.bincount((hashed ^ (hashed >> 15)) & (BUCKETS - 1), minlength=BUCKETS)


def _vectors(counts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    v = np.log1p(np.asarray(counts, dtype=np.float32)) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    n, df = 0, np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts = ngram_counts(text)
            if counts is not None:
                n += 1
                df += counts > 0
    yield pd.DataFrame({"bucket": range(-1, BUCKETS), "df": np.concatenate([[n], df])})


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from the texts that are farthest from each other."""
    start = [0]
    nearest = vectors @ vectors[0]
    while len(start) < min(k, len(vectors)):
        start.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[start[-1]])
    centroids = vectors[start]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) for i in range(len(centroids))])
        centroids = sums[np.linalg.norm(sums, axis=1) > 0]
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


def fit_language_model(
    docs: DataFrame, *, centroids_per_language: int = 4, texts_per_language: int = 1000
) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang`` of ``docs``.

    Document frequencies cover every row. The centroids of a language are fitted on
    about ``texts_per_language`` of its texts, picked by a hash of the text.
    """
    labeled = docs.select("text", F.col("lang").cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    sums = labeled.mapInPandas(_document_frequencies, "bucket int, df long").groupBy("bucket").agg(F.sum("df").alias("df"))
    df = dict(map(tuple, sums.collect()))  # one row for each bucket
    idf = np.log((1 + df.get(-1, 0)) / (1 + np.array([df.get(i, 0) for i in range(BUCKETS)]))).astype(np.float32) + 1

    share = F.least(F.lit(1.0), F.lit(float(texts_per_language)) / F.col("n"))
    languages = labeled.groupBy("lang").agg(F.count("*").alias("n")).select("lang", share.alias("share"))
    # The languages fit in a broadcast: the model has several long rows for each of them.
    sample = labeled.join(F.broadcast(languages), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("share") * 1_000_003)

    def centroids_of(group: pd.DataFrame) -> pd.DataFrame:
        counts = [x for x in map(ngram_counts, group["text"].sort_values()) if x is not None]
        found = _cluster(_vectors(counts, idf), centroids_per_language) if counts else []
        rows = [(group["lang"].iloc[0], x.tolist()) for x in found]
        return pd.DataFrame(rows, columns=["lang", "centroid"], dtype=object)

    rows = sample.groupBy("lang").applyInPandas(centroids_of, "lang string, centroid array<float>").collect()
    rows.sort(key=lambda r: r["lang"])
    return LanguageModel(
        tuple(r["lang"] for r in rows),
        np.array([r["centroid"] for r in rows], dtype=np.float32).reshape(-1, BUCKETS),
        idf,
    )


def identify_language(docs: DataFrame, model: LanguageModel, *, min_cosine: float = 0.15) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected`` to ``docs``.

    Columns of ``docs`` with these names are replaced. ``rejected`` marks texts without
    letters, and those whose nearest centroid has a cosine under ``min_cosine``; short texts
    have few n-grams in common with any centroid, so their limit is lower.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in texts:
            names, scores, rejected = [UNDETERMINED] * len(batch), np.zeros(len(batch)), np.ones(len(batch), dtype=bool)
            for at in range(0, len(batch), 256):
                counts = {at + i: c for i, t in enumerate(batch.iloc[at : at + 256]) if (c := ngram_counts(t)) is not None}
                rejected[list(counts)] = False
                if counts and m.languages:
                    cosines = _vectors(list(counts.values()), m.idf) @ m.centroids.T
                    for i, best, x in zip(counts, cosines.argmax(axis=1), cosines.max(axis=1), strict=True):
                        names[i], scores[i] = m.languages[best], min(max(float(x), 0.0), 1.0)
                        rejected[i] = x < min_cosine * min(1.0, np.count_nonzero(counts[i]) / ENOUGH_NGRAMS) ** 0.5
            yield pd.DataFrame({"lang_pred": names, "score": scores, "rejected": rejected})

    found = docs.withColumn("lang_pred", nearest(F.col("text")))
    return found.withColumns({c: F.col(f"lang_pred.{c}") for c in ("score", "rejected", "lang_pred")})


def is_held_out(remainder: int, divisor: int) -> Column:
    """Whether the checksum of a document's id falls on the side kept from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is kept from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", is_held_out(2, 4))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select("doc_id", "held_out", "lang_pred", "score", "rejected")
