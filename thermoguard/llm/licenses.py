"""Finding license notices in texts by an exact set-similarity join.

A notice is known by its words. A block of text has it when it holds at least
``containment`` of the notice's distinct words. Blocks are twice as long as the notice
and overlap by half, so a notice lies whole in one of them wherever it begins.

Comparing every block with every notice is avoided by three filters, none of which
loses a match. The words are put in one order, from the rarest in the corpus to the most
frequent. A block that shares enough words with a notice

- shares one of the few rarest words of the notice, which are in few blocks (prefix);
- has at least as many words as have to be shared (length);
- has enough words left behind the first shared one, as has the notice (position).

Words that are in no notice can't be shared, so blocks are compared without them. What
passes the filters is counted exactly. Everything stays in the rows of the scan; only the
matches are grouped by document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.llm.storage import table

CONTAINMENT = 0.9

# Names that have to stand word by word, with the label that they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening sentences and short forms of common license notices, with their labels.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "licensed under the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("creative-commons", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("creative-commons", "Licensed under CC BY 4.0"),
    ("non-commercial", "licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    ("non-commercial", "Licensed under CC BY-NC 4.0"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
]

# ASCII characters that are no part of a word in lower case.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Shortest half of a block, in words. Notices of similar length share their blocks.
_SHORTEST = 8


@dataclass(frozen=True)
class Notice:
    """Words that mark a license; of a ``phrase`` all of them, one after another."""

    label: str
    words: tuple[str, ...]
    phrase: bool
    needed: int

    @property
    def half_block(self) -> int:
        return max(_SHORTEST, 1 << (len(self.words) - 1).bit_length())


def _notice(label: str, text: str, containment: float, phrase: bool) -> Notice:
    words = tuple(w for w in re.split(_BETWEEN, text.lower()) if w)
    n = len(set(words))
    return Notice(label, words, phrase, n if phrase else ceil(round(containment * n, 9)))


def words_of(text: Column) -> Column:
    """The words of a text in order, in lower case; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def rarest_first(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """The words of all notices by the number of texts that have them, then by name."""
    shared = docs.select(F.explode(F.array_intersect(_texts(vocabulary), words_of(F.col("text")))).alias("word"))
    texts = {r["word"]: r["count"] for r in shared.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (texts.get(w, 0), w))


def _prefix(notice: Notice, order: list[str]) -> tuple[list[str], list[str]]:
    """The distinct words of a notice, rarest first, and those that a match can't do without."""
    own = sorted(set(notice.words), key=order.index)
    return own, own[: len(own) - notice.needed + 1]


def _posted(notices: list[Notice], order: list[str]) -> Column:
    """Each rare word of each notice, with what a block has to share with that notice."""
    return F.array(
        *[
            F.struct(
                F.lit(word).alias("word"),
                F.lit(n.half_block).alias("half"),
                F.lit(len(own) - at).alias("notice_left"),
                F.lit(n.label).alias("label"),
                F.lit(n.phrase).alias("phrase"),
                F.lit(n.needed).alias("needed"),
                _texts(own).alias("notice_words"),
                _texts(list(n.words)).alias("in_order"),
            )
            for n in notices
            for own, rare in [_prefix(n, order)]
            for at, word in enumerate(rare)
        ]
    )


def _blocks(words: Column, half: int, notices: list[Notice], order: list[str]) -> Column:
    """Blocks of ``2 * half`` words that have enough words of the given notices."""
    least = min(n.needed for n in notices)
    known = _texts([w for w in order if any(w in n.words for n in notices)])

    def block(at: Column) -> Column:
        own = F.slice(words, at + 1, F.lit(2 * half))
        # The intersection keeps the order of its first array: rarest words first.
        return F.struct(F.lit(half).alias("half"), F.lit(least).alias("least"), at.alias("at"), own.alias("block"), F.array_intersect(known, own).alias("own"))

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(half))
    return F.filter(F.transform(starts, block), lambda b: F.size(b["own"]) >= least)


def _matches(docs: DataFrame, notices: list[Notice], order: list[str]) -> DataFrame:
    """(row, doc_id, n_words, label, places, score): rows of ``docs`` (row, doc_id, words) with the notices of their blocks.

    A row without any notice is kept, at least once, with a null label.
    """
    halves = sorted({n.half_block for n in notices})
    rare = sorted({w for n in notices for w in _prefix(n, order)[1]})
    blocks = F.concat(*[_blocks(F.col("words"), h, [n for n in notices if n.half_block == h], order) for h in halves])
    found = docs.select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.inline_outer(F.when(F.arrays_overlap("words", _texts(rare)), blocks)),
    )
    tokens = found.select("*", F.posexplode_outer(F.slice("own", F.lit(1), F.size("own") - F.col("least") + 1)).alias("own_place", "word"))
    # A few rows for each notice, whatever the size of the corpus.
    posted = docs.sparkSession.range(1).select(F.inline(_posted(notices, order))).withColumnRenamed("half", "notice_half")
    own_left = F.size("own") - F.col("own_place")
    common = F.array_intersect("notice_words", "own")
    passed = tokens.join(
        F.broadcast(posted),
        (tokens["word"] == posted["word"])
        & (F.col("half") == F.col("notice_half"))
        & (F.size("own") >= F.col("needed"))
        & (F.least(own_left, "notice_left") >= F.col("needed")),
        "left",
    ).drop(posted["word"])
    # A block meets a notice at each rare word that they share; the first one counts.
    met = passed.withColumn("common", common).withColumn("met", (F.size("common") >= F.col("needed")) & (F.get("common", F.lit(0)) == F.col("word")))
    # Places in the second half belong to the next block.
    begins = F.filter(
        F.sequence(F.lit(0), F.col("half") - 1), lambda i: F.slice("block", i + 1, F.size("in_order")) == F.col("in_order")
    )
    placed = met.withColumn("places", F.when(F.col("met") & F.col("phrase"), F.transform(begins, lambda i: i + F.col("at"))))
    has = F.col("met") & (~F.col("phrase") | (F.size("places") > 0))
    score = F.size("common") / F.size("notice_words")
    return placed.select("row", "doc_id", "n_words", *[F.when(has, c).alias(name) for name, c in {"label": F.col("label"), "places": F.col("places"), "score": score}.items()])


def find_notices(
    docs: DataFrame,
    notices: list[tuple[str, str]] | None = None,
    phrases: dict[str, str] | None = None,
    *,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """License notices in each row of ``docs`` (doc_id, text).

    Gives doc_id and n_words; n_phrases, first_word and last_word: how often the phrases
    occur, and where the first and the last one begin (words count from 0); phrase_labels and
    labels: sorted labels of the phrases, and of phrases and notices; score: the largest
    share of a notice's words that a block has, 0 if none has enough. Notices and phrases
    are a bounded list that goes to every task.

    Words are compared whatever their case. Null and empty texts have no words. Rows may
    repeat, and doc_id may be null: each row is judged by its own text. Other columns are
    left out.
    """
    notices = NOTICES if notices is None else notices
    phrases = PHRASES if phrases is None else phrases
    wanted = [_notice(label, text, containment, False) for label, text in notices]
    wanted += [_notice(label, text, containment, True) for text, label in phrases.items()]
    order = rarest_first(docs, sorted({w for n in wanted for w in n.words}))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    found = _matches(rows, wanted, order)

    names = sorted({n.label for n in wanted})
    is_phrase = F.col("places").isNotNull()
    by_row = found.groupBy("row", "doc_id", "n_words").agg(
        F.coalesce(F.sum(F.size("places")), F.lit(0)).alias("n_phrases"),
        F.min(F.get("places", F.lit(0))).cast("long").alias("first_word"),
        F.max(F.get("places", F.size("places") - 1)).cast("long").alias("last_word"),
        F.coalesce(F.max("score"), F.lit(0.0)).alias("score"),
        *[F.bool_or((F.col("label") == name) & is_phrase).alias(f"phrase_{i}") for i, name in enumerate(names)],
        *[F.bool_or(F.col("label") == name).alias(f"any_{i}") for i, name in enumerate(names)],
    )

    def labels(kind: str) -> Column:
        return F.array_compact(F.array(*[F.when(F.col(f"{kind}_{i}"), F.lit(name)) for i, name in enumerate(names)]))

    return by_row.select(
        "doc_id", "n_words", "n_phrases", "first_word", "last_word", labels("phrase").alias("phrase_labels"), labels("any").alias("labels"), "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = find_notices(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
