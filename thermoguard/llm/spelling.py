"""Grouping spelling variants: words of a corpus that are one letter apart.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Near words are found by pivotal bigrams. All bigrams are put in one order, from the
rarest to the most frequent. The prefix of a word holds its first three bigrams in that
order. Two of those, its pivots, don't overlap, so one edit spares at least one of them.
Of two near words, the one whose prefix ends earlier in the order has a pivot that is
also in the prefix of the other. So pivots only have to be looked up in prefixes.

A spared bigram also tells where its word may differ: either all letters before it are
the same, at the same places, or all letters behind it are, counted from the end. On the
other side, where the edit is, one half is the same. Words are only compared if they share
the bigram, its place and these letters. So a bigram that is in very many words costs
no more than the words that are nearly alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.llm.storage import stored, table

MIN_LETTERS = 5
MIN_COUNT = 3
# A form has to be so many times as frequent as its variants.
DOMINANCE = 2
# Bigrams in a prefix: one edit can spoil two, and one more has to be left.
_PREFIX = 3
# All characters but A-Z, a-z and À-ÿ. Java reads text much faster by this than by what it is not.
_BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\xBF\x{100}-\x{10FFFF}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_in(text: Column) -> Column:
    """Runs of Latin letters in a text, with A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN), "")


def count_words(words: DataFrame) -> DataFrame:
    """(word, n) from one row per occurrence: words that are long and frequent enough."""
    counts = words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= MIN_COUNT)


def prefix_places(word: str, ranks: dict[str, int]) -> list[int]:
    """Places of the rarest bigrams of a word; all that equal the last of them are in."""
    own = [ranks[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(own)[min(_PREFIX, len(own)) - 1]
    return [i for i, rank in enumerate(own) if rank <= last]


def pivot_places(word: str, places: list[int], costs: dict[str, int]) -> tuple[int, int]:
    """The two places, of bigrams that don't overlap, whose bigrams are least frequent together.

    Goes through the places in order and keeps the cheapest bigram that ended before.
    """
    best, before, waiting = None, None, []
    for i in places:
        cost = costs[word[i : i + 2]]
        while waiting and waiting[0][1] <= i - 2:
            before = min(before, waiting[0]) if before else waiting[0]
            waiting.pop(0)
        if before and (best is None or cost + before[0] < best[0]):
            best = cost + before[0], before[1], i
        waiting.append((cost, i))
    return best[1], best[2]


def _same_before(word: str, place: int, side: str) -> Iterator[str]:
    """What a near word shares if the edit is behind the bigram at ``place``.

    Words of different lengths have to agree on where the halves part, so a word gives
    its letters once as the shorter and once as the longer of the two.
    """
    same = word[: place + 2]
    for shorter in (len(word) - 1, len(word)):
        rest = shorter - len(same)
        if rest < 0:
            continue
        if rest <= len(same):  # few letters are left, and enough are the same
            yield f"{side}{place} {same}"
            continue
        half = rest // 2
        yield f"{side}{place} {shorter} {word[: len(same) + half]}"
        yield f"{side}{place} {shorter} {same} {word[len(word) - rest + half :]}"


def keys_of(word: str, places: list[int]) -> set[int]:
    """Hashes of what a near word shares with this one, if the bigram at one of the places is spared."""
    turned = word[::-1]
    texts = {k for i in places for k in _same_before(word, i, "<")}
    texts |= {k for i in places for k in _same_before(turned, len(word) - 2 - i, ">")}
    return {xxhash.xxh64_intdigest(t) - 2**63 for t in texts}


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs of near words, in both directions, from ``counts`` (word, n): (word, n, near, near_n).

    ``counts`` has each word once; words have at least four letters.
    """
    bigrams = counts.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("g"))
    # At most the square of the alphabet, whatever the number of words.
    costs = {r["g"]: r["count"] for r in bigrams.groupBy("g").count().collect()}
    ranks = {g: i for i, g in enumerate(sorted(costs, key=lambda g: (costs[g], g)))}

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                rows = []
                for word, n in batch.iloc[at : at + 2000].itertuples(index=False):
                    places = prefix_places(word, ranks)
                    pivots = keys_of(word, list(pivot_places(word, places, costs)))
                    rows += [(key, word, n, key in pivots) for key in pivots | keys_of(word, places)]
                yield pd.DataFrame(rows, columns=["key", "word", "n", "pivot"])

    posted = stored(counts.select("word", "n").mapInPandas(post, "key long, word string, n long, pivot boolean"), "spelling")
    pivots = posted.where("pivot").select("key", "word", "n")
    prefixes = posted.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    alike = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    this, other = F.struct("word", "n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"))
    pairs = pivots.join(prefixes, "key").where(alike).select(F.least(this, other).alias("a"), F.greatest(this, other).alias("b")).distinct()
    both = [F.struct(f"{x}.word", f"{x}.n", F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*both)))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following the forms ends.

    Each round doubles the steps that are taken at once. Forms grow in frequency, so
    there are no circles and few rounds.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        if ways.where("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.drop("moved")


def group_spellings(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word that is long and frequent enough.

    ``words`` has one row per occurrence, in its column ``word``; null is no word. A word's
    form is its most frequent near word, the first by code points among equals, if that is
    at least twice as frequent as the word; else null. ``root`` is where the forms of forms
    end: the word itself if it has none. ``n`` counts occurrences and ``n_near`` near words.
    """
    counts = stored(count_words(words), "spelling")
    # The smallest word among the most frequent ones: larger counts sort first as negatives.
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.minus") >= DOMINANCE * F.col("n")
    formed = stored(
        counts.join(near, "word", "left").select(
            "word",
            F.when(dominant, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(dominant, -F.col("best.minus")).alias("form_n"),
        ),
        "spelling",
    )
    roots = _roots(formed.where("form IS NOT NULL").select("word", "form"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_spellings(table(spark, data_dir, "documents").select(F.explode(words_in(F.col("text"))).alias("word")))
