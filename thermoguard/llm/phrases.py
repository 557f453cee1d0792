"""Mining fixed phrases per language by best-first branch and bound.

A phrase of two to four words scores by how exclusively its parts occur together: for each
way to cut it in two, twice its own count over the sum of the counts of both parts, in
parts per million; the lowest cut counts. A phrase that mostly occurs inside one longer
phrase is dropped.

Counting every phrase of every length isn't needed. A longer phrase is no more frequent
than a phrase ``p`` inside it, so if it begins (or ends) with ``p``, and ``p`` begins
(or ends) with the word ``w``, it scores at most 2 * n(p) / (n(w) + n(p)). This bound is
known before anything longer is counted. So phrases wait in a frontier, and those with the
highest bounds are extended first, by one word on both sides, in one pass over the corpus
for many of them. A language is settled once it has enough surviving phrases that score
no less than any bound in its frontier, ties included. The rest is never counted.

The texts are read once and stored as 64-bit hashes of their words, which all passes use.
A pair is only counted if both words are frequent, and a longer phrase if the pair at its
new end is, as it can't be more frequent itself. Each task counts its own phrases first, and sends every phrase on
with its count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoguard.llm.storage import small_batches, stored, table

LONGEST = 4
# Phrases extended in one pass; every task gets them as hashes of 8 bytes. The first pass
# takes fewer: it settles enough to know which of the others are worth extending.
PHRASES_PER_PASS = 500_000
PHRASES_AT_FIRST = 20_000
# Bits that mark frequent words, or pairs of words. Others pass as well where they share a bit.
MARKS = 2**26
# Words counted together in a task, and words whose hashes it remembers.
WORDS_PER_COUNT = 300_000
WORDS_KNOWN = 200_000
ROWS_PER_BATCH = 50_000
_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
# Characters that end a piece of text. As none is part of a word, a dot can stand for all.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_UPPER + _ENDS, _LOWER + b"." * len(_ENDS))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(20)
_PHRASE = ["lang", "phrase"]


class _Hashes(dict):
    """Hashes of words, 0 for the end of a piece; new words are noted in ``fresh``."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[tuple[int, bytes]] = []

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KNOWN:
            self.clear()
        value = 0 if word == b"." else xxhash.xxh64_intdigest(word) or 1
        self[word] = value
        if value:
            self.fresh.append((value, word))
        return value


def _spaced(text: bytes | None) -> bytes:
    """A UTF-8 text with A-Z in lower case and a dot, set apart, around each piece."""
    return b". " + (text or b"").translate(_PLAIN).replace(b".", b" . ") + b" ."


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each text's words, with a 0 around each piece; also the text behind each hash."""
    hashes = _Hashes()
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            texts = pa.array([_spaced(t.as_py()) for t in part["text"]], pa.binary())
            words = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
            distinct = words.flatten().dictionary_encode()
            own = np.fromiter((hashes[w] for w in distinct.dictionary.cast(pa.binary()).to_pylist()), dtype=np.uint64)
            codes = own[distinct.indices.to_numpy()]
            places = (words.offsets.to_numpy() - words.offsets[0].as_py()) * 8
            coded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(codes)])
            yield pa.record_batch([part["lang"], coded, pa.nulls(len(part), pa.int64()), pa.nulls(len(part), pa.binary())], schema=_CODES)
            if hashes.fresh:
                values, names = zip(*hashes.fresh, strict=True)
                hashes.fresh.clear()
                yield from _rows(_CODES, hash=np.array(values, dtype=np.uint64).view(np.int64), word=list(names))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """The stored hashes of many texts of one language."""
    waiting: dict[str, list[bytes]] = {}
    total = 0
    for batch in batches:
        for lang, words in zip(batch["lang"], batch["words"], strict=True):
            codes = words.as_py()
            waiting.setdefault(lang.as_py(), []).append(codes)
            total += len(codes) // 8
            if total >= WORDS_PER_COUNT:
                while waiting:
                    own, parts = waiting.popitem()
                    yield own, np.frombuffer(b"".join(parts), dtype=np.uint64)
                total = 0
    yield from ((lang, np.frombuffer(b"".join(parts), dtype=np.uint64)) for lang, parts in waiting.items())


def _chained(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of words."""
    total = words[0]
    for w in words[1:]:
        total = (total ^ (total >> np.uint64(29))) * _FACTOR + w
    return total


def _rows(schema: pa.Schema, **columns: object) -> Iterator[pa.RecordBatch]:
    """Batches of rows with the given arrays or single values; other columns are null."""
    n = max(len(c) for c in columns.values() if isinstance(c, (np.ndarray, list)))
    for at in range(0, n, ROWS_PER_BATCH):
        size = min(ROWS_PER_BATCH, n - at)
        own = {k: c[at : at + size] if isinstance(c, (np.ndarray, list)) else pa.repeat(c, size) for k, c in columns.items()}
        yield pa.record_batch([own.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)


def _counted(words: list[np.ndarray]) -> dict[str, np.ndarray]:
    """How often each sequence of words occurs; those over the end of a piece are left out."""
    inside = np.flatnonzero(np.all([w != 0 for w in words], axis=0))
    keys = _chained([w[inside] for w in words])
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    first = inside[order[starts]]
    return {"n": np.diff(np.append(starts, len(keys))), **{f"w{i}": w[first].view(np.int64) for i, w in enumerate(words)}}


_CODES = pa.schema([("lang", pa.string()), ("words", pa.binary()), ("hash", pa.int64()), ("word", pa.binary())])
_COUNTS = pa.schema([("lang", pa.string()), ("w0", pa.int64()), ("w1", pa.int64()), ("n", pa.int64())])
_LONGER = pa.schema([("lang", pa.string()), *((f"w{i}", pa.int64()) for i in range(LONGEST)), ("begins", pa.bool_()), ("n", pa.int64())])


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words; w1 is null."""
    for lang, words in _chunks(batches):
        yield from _rows(_COUNTS, lang=lang, **_counted([words]))


def _pairs(marks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of pairs of marked words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _chunks(batches):
            frequent = _marked(marks, words)
            at = np.flatnonzero(frequent[:-1] & frequent[1:])
            yield from _rows(_COUNTS, lang=lang, **_counted([words[at], words[at + 1]]))

    return count


def _marks(phrases: DataFrame, places: Column) -> np.ndarray:
    """MARKS bits, in words of 64, in which the bit of each phrase is set."""
    place = places.bitwiseAND(F.lit(MARKS - 1))
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    found = phrases.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, dtype=np.int64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy()
    return marks.view(np.uint64)


def _marked(marks: np.ndarray, places: np.ndarray) -> np.ndarray:
    place = places & np.uint64(MARKS - 1)
    return (marks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _extender(picked: dict[int, np.ndarray], marks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts phrases one word longer than the picked ones, which are sorted hashes by number of words."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _chunks(batches):
            frequent = _marked(marks, (words[:-1] >> _SHIFT) ^ words[1:])
            for size, wanted in picked.items():
                n = len(words) - size  # places where a longer phrase may begin
                if n <= 0:
                    continue
                own = _chained([words[i : i + n + 1] for i in range(size)])
                hit = wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own
                # The picked phrase is the end of the longer one, or its beginning.
                for begins, at in ((False, np.flatnonzero(hit[1:] & frequent[:n])), (True, np.flatnonzero(hit[:-1] & frequent[size - 1 :]))):
                    yield from _rows(_LONGER, lang=lang, begins=begins, **_counted([words[at + i] for i in range(size + 1)]))

    return extend


def _extensions(coded: DataFrame, picked: DataFrame, marks: np.ndarray, least: int) -> DataFrame:
    """(lang, phrase, a): frequent phrases that are one word longer than those of ``picked``."""
    hashes = {}
    phrases = picked.select("phrase").toArrow()["phrase"]  # at most PHRASES_PER_PASS
    for size in range(2, LONGEST):
        own = pc.list_flatten(phrases.filter(pc.equal(pc.list_value_length(phrases), size))).to_numpy()
        if len(own):
            hashes[size] = np.unique(_chained(list(own.view(np.uint64).reshape(-1, size).T)))
    schema = "lang string, w0 long, w1 long, w2 long, w3 long, begins boolean, n long"
    words = ["w0", "w1", "w2", "w3"]
    # A phrase may extend one picked phrase at its end and another at its beginning.
    counts = coded.mapInArrow(_extender(hashes, marks), schema).groupBy("lang", *words, "begins").agg(F.sum("n").alias("a"))
    phrase = F.array_compact(F.array(*words))
    return counts.where(F.col("a") >= least).groupBy("lang", phrase.alias("phrase")).agg(F.max("a").alias("a"))


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to ``phrases`` the lowest cut (score, k, l, r) and the bound for longer phrases.

    While the count of a part isn't known, there is no cut.
    """
    size = F.size("phrase")
    cuts = phrases.select(*_PHRASE, "a", "done", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("phrase", F.lit(1), F.col("k")), "rest": F.slice("phrase", F.col("k") + 1, size - F.col("k"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part], "left")
    # Products may pass 64 bits.
    cuts = cuts.withColumn("score", F.expr("CAST(a AS decimal(20, 0)) * 2000000BD div CAST(l + r AS decimal(20, 0))"))
    outer = F.min(F.least(F.when(F.col("k") == 1, F.col("l")), F.when(F.col("k") == size - 1, F.col("r"))))
    found = cuts.groupBy(*_PHRASE, "a", "done").agg(
        F.when(F.count("score") == F.count("*"), F.min(F.struct("score", "k", "l", "r"))).alias("cut"), outer.alias("outer")
    )
    return found.withColumn("bound", F.expr("CAST(a AS decimal(20, 0)) * 2000000BD div CAST(outer + a AS decimal(20, 0))")).drop("outer")


def _surviving(scored: DataFrame, inside_percent: int) -> DataFrame:
    """Phrases with a final score that don't mostly occur inside one longer phrase.

    It is enough to look at phrases that are one word longer: they are no rarer than any
    longer phrase around them.
    """
    size = F.size("phrase")
    parts = F.array(F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1))
    longer = scored.where(size > 2).select("lang", F.explode(parts).alias("phrase"), "a").groupBy(*_PHRASE).agg(F.max("a").alias("longer"))
    settled = scored.where((F.col("done") | (size == LONGEST)) & F.col("cut").isNotNull())
    mostly = F.coalesce(F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * inside_percent, F.lit(False))
    return settled.join(longer, _PHRASE, "left").where(~mostly).select(*_PHRASE, "a", "cut.*")


def _settled(docs: DataFrame, top: int, least: int, inside_percent: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Surviving phrases as hashes, each language's lowest score to keep, the word behind each hash, and all words per language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    stored_codes = stored(texts.mapInArrow(_coded, "lang string, words binary, hash long, word binary"), "phrases")
    coded = stored_codes.where("words IS NOT NULL").select("lang", "words")
    names = stored_codes.where("words IS NULL").select("hash", F.col("word").cast("string").alias("word"))

    def counted(count: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
        return coded.mapInArrow(count, "lang string, w0 long, w1 long, n long").groupBy("lang", "w0", "w1").agg(F.sum("n").alias("a"))

    words = stored(counted(_single), "phrases")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = words.where(F.col("a") >= least)
    pairs = stored(counted(_pairs(_marks(words, F.col("w0")))).where(F.col("a") >= least), "phrases")
    marks = _marks(pairs, F.shiftrightunsigned("w0", int(_SHIFT)).bitwiseXOR(F.col("w1")))
    counts = words.union(pairs).select("lang", F.array_compact(F.array("w0", "w1")).alias("phrase"), "a")

    phrases = counts.where(F.size("phrase") > 1).withColumn("done", F.lit(False))
    single = counts.where(F.size("phrase") == 1)
    most = min(PHRASES_AT_FIRST, PHRASES_PER_PASS)
    while True:
        scored = stored(_scored(phrases, single.unionByName(phrases.select(*_PHRASE, "a"))), "phrases")
        surviving = stored(_surviving(scored, inside_percent), "phrases")
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        limits = surviving.withColumn("place", place).where(F.col("place") <= top).where(F.col("place") == top).select("lang", F.col("score").alias("limit"))
        limits = stored(limits, "phrases")
        waiting = scored.where(~F.col("done") & (F.size("phrase") < LONGEST)).join(F.broadcast(limits), "lang", "left")
        frontier = waiting.where("limit IS NULL OR bound >= limit").orderBy(F.desc("bound"), *_PHRASE).limit(most)
        picked = stored(frontier.select(*_PHRASE, "a", F.lit(True).alias("done")), "phrases")
        if picked.isEmpty():
            break
        most = PHRASES_PER_PASS
        new = _extensions(coded, picked, marks, least).withColumn("done", F.lit(False))
        every = scored.select(*_PHRASE, "a", "done").unionByName(picked).unionByName(new)
        phrases = stored(every.groupBy(*_PHRASE).agg(F.max("a").alias("a"), F.bool_or("done").alias("done")), "phrases")
    return surviving, limits, names, totals


def mine_phrases(docs: DataFrame, *, top: int = 2000, least: int = 30, inside_percent: int = 80) -> DataFrame:
    """The best phrases of each language of ``docs`` (lang, text).

    Gives lang, rank (from 1), phrase, its count a, the counts l and r of both parts at the
    lowest cut, n (all words of the language) and score. Phrases that occur less than
    ``least`` times are no candidates; one that has ``inside_percent`` of its occurrences, or
    more, inside one longer candidate is dropped. Equal scores are put in order by a, then by
    phrase. Null languages count as ``und``; null and empty texts have no words. Repeated rows
    count each time.
    """
    with small_batches(docs.sparkSession):
        surviving, limits, names, totals = _settled(docs, top, least, inside_percent)
    best = surviving.join(F.broadcast(limits), "lang", "left").where("limit IS NULL OR score >= limit")
    placed = best.select("*", F.posexplode("phrase").alias("at", "hash"))
    # A few thousand words for each language; a word has its text from many tasks.
    worded = (
        names.join(F.broadcast(placed.select("hash").distinct()), "hash")
        .distinct()
        .join(placed, "hash")
        .groupBy(*_PHRASE, "a", "l", "r", "score")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
        .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "l", "r", F.col("score").cast("long").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = worded.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language of the documents."""
    return mine_phrases(table(spark, data_dir, "documents"))
