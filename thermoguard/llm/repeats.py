"""Removing passages that an earlier document already has, byte by byte.

A byte goes when it lies in a string of ``length`` bytes that also starts in a document
with a smaller id. Strings that long are everywhere, so they travel in segments. The
key of a string is the smallest hash of the shorter strings in it; neighbouring
strings mostly share it, and equal strings always do. Neighbours with one key form a
segment, which is sent as two numbers: its key and a hash of all its bytes.

- A segment that an earlier document has as a whole is settled by these numbers.
- A segment whose key is known from another, different segment may share a part of it,
  as happens at the ends of a passage. Only these are fetched as text. What several
  documents may have of them is sorted by suffix arrays, in blocks of bounded size, where
  equal strings stand together.
- A key with too many different segments for one block is dealt to several. What is
  first in its own block is compared over all blocks by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoguard.llm.storage import stored, table
from thermoguard.llm.suffixes import suffix_array

# Bytes of text in one suffix array, and different segments of one key in a block.
BLOCK_BYTES = 400_000
SEGMENTS_PER_KEY = 4000
_BYTE_HASHES = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _string_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the hash of the string of that length at each place."""
    powers = {1: _BYTE_HASHES[data]}
    size = 1
    while 2 * size <= max(lengths):
        powers[2 * size] = _mixed(powers[size][:-size] * _FACTOR + powers[size][size:])
        size *= 2
    out = []
    for length in lengths:
        n, at, total = len(data) - length + 1, 0, np.uint64(0)
        for size in sorted(powers, reverse=True):
            if length - at >= size:
                total = total * _FACTOR + powers[size][at : at + n]
                at += size
        out.append(_mixed(total))
    return out


def segments(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """(pos, n, key, content): runs of ``n`` strings of ``length`` bytes from byte ``pos`` on."""
    if len(text) < length:
        return tuple(np.zeros(0, dtype=t) for t in (np.int32, np.int32, np.int64, np.int64))
    short = max(1, length // 2 - 1)
    least, whole = _string_hashes(np.frombuffer(text, dtype=np.uint8), (short, length))
    width, size = length - short + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[: size - width], least[width - size :])
    pos = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    n = np.diff(np.append(pos, len(least)))
    if n.max() > length:  # the first and the last string have to cover the segment
        parts = -(-n // length)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        pos = np.repeat(pos, parts) + within * length
        n = np.diff(np.append(pos, len(least)))
    content = _mixed(whole[pos] * _FACTOR + whole[pos + n - 1] + n.astype(np.uint64))
    return pos.astype(np.int32), n.astype(np.int32), least[pos].view(np.int64), content.view(np.int64)


def _spans(doc: np.ndarray, pos: np.ndarray) -> pd.DataFrame:
    """Runs of neighbouring strings as (doc_id, pos, n)."""
    order = np.lexsort((pos, doc))
    doc, pos = doc[order], pos[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (pos[1:] != pos[:-1] + 1)])[: len(doc)])
    return pd.DataFrame({"doc_id": doc[new], "pos": pos[new], "n": np.diff(np.append(new, len(doc)))})


def _shared(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each string may also be in another document, going by its hash."""
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]])[: len(order)])
    if not len(starts):
        return np.zeros(0, dtype=bool)
    mixed = np.minimum.reduceat(doc[order], starts) < np.maximum.reduceat(doc[order], starts)
    out = np.empty(len(order), dtype=bool)
    out[order] = np.repeat(mixed, np.diff(np.append(starts, len(order))))
    return out


def _first_documents(text: np.ndarray, row: np.ndarray, doc: np.ndarray, kept: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the strings in the ``kept`` stretches of ``text``, with the first document of each string.

    Stretches that are the same, as those of a passage mostly are, are sorted once.
    """
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(kept) > 1) | (np.diff(row[kept]) > 0)])[: len(kept)])
    if not len(starts):
        return kept, kept
    sizes = np.diff(np.append(starts, len(kept)))
    begins, known = kept[starts], {}
    kind = np.array([known.setdefault(text[a : a + n].tobytes(), len(known)) for a, n in zip(begins, sizes, strict=True)])
    earliest = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(earliest, kind, doc[begins])

    lengths = np.array([len(x) for x in known])
    own = np.repeat(np.arange(len(known)), lengths)
    offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    distinct = b"".join(known)
    order = np.array(suffix_array(distinct), dtype=np.int64)
    order = order[offset[order] + length <= lengths[own[order]]]
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(distinct, dtype=np.uint8), length)[order]
    groups = np.flatnonzero(np.concatenate([[True], (strings[1:] != strings[:-1]).any(axis=1)]))
    first = np.repeat(np.minimum.reduceat(earliest[own[order]], groups), np.diff(np.append(groups, len(order))))

    # Every stretch of a kind has its strings.
    members = np.argsort(kind, kind="stable")
    count = np.bincount(kind)
    times = count[own[order]]
    which = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat((np.cumsum(count) - count)[own[order]], times)
    return begins[members[which]] + np.repeat(offset[order], times), np.repeat(first, times)


def _compare(block: pd.DataFrame, length: int) -> pd.DataFrame:
    """Strings of one block that an earlier document has; of split keys, also the first ones.

    Only stretches with strings whose hash is in several documents are sorted. Equal
    strings have equal hashes, so none is missed, and the suffix array decides.
    """
    text = np.frombuffer(b"".join(block["bytes"]), dtype=np.uint8)
    sizes = block["bytes"].map(len).to_numpy()
    row = np.repeat(np.arange(len(block)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    doc, pos = block["doc_id"].to_numpy()[row], block["pos"].to_numpy()[row] + offset
    whole = _string_hashes(text, (length,))[0]
    places = np.flatnonzero(offset + length <= sizes[row])
    shared = _shared(whole[places], doc[places])
    wanted = np.zeros(len(text), dtype=bool)
    wanted[places[shared]] = True

    cover = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(cover, places[shared], 1)
    np.add.at(cover, places[shared] + length, -1)
    kept = np.flatnonzero(np.cumsum(cover)[:-1])
    order, first = _first_documents(text, row, doc, kept, length)
    order, first = order[wanted[order]], first[wanted[order]]
    strings = np.lib.stride_tricks.sliding_window_view(text, length)
    later = order[doc[order] > first]
    found = _spans(doc[later], pos[later]).assign(a=None, b=None)
    split = block["split"].to_numpy()[row]
    open_ = np.concatenate([order[doc[order] == first], places[~shared]])
    open_ = open_[split[open_]]
    if len(open_):
        other = _mixed(strings[open_].astype(np.uint64) @ (_BYTE_HASHES[:length] ^ _FACTOR))
        rest = pd.DataFrame({"doc_id": doc[open_], "pos": pos[open_], "n": 1, "a": whole[open_].view(np.int64), "b": other.view(np.int64)})
        found = pd.concat([found, rest]) if len(found) else rest
    return found.astype({"a": "Int64", "b": "Int64"})


def _dealt(unsettled: DataFrame, blocks: int) -> DataFrame:
    """Add ``block`` and ``split``: segments of one key share a block, unless they are too many for it."""
    crowded = unsettled.groupBy("key").count().where(F.col("count") > SEGMENTS_PER_KEY)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / SEGMENTS_PER_KEY)
    # By place as well, since a long document may hold most segments of a key.
    block = F.pmod(F.xxhash64("key", F.pmod(F.xxhash64("doc_id", "pos"), parts)), F.lit(blocks))
    return unsettled.join(crowded, "key", "left").withColumns({"block": block, "split": parts > 1})


def repeated_strings(docs: DataFrame, *, length: int = 50) -> DataFrame:
    """(doc_id, pos, n): ``n`` neighbouring strings from byte ``pos`` on that occur in earlier documents."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= length)
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [segments(t, length) for t in part["text"]]
                ids = np.repeat(part["doc_id"].to_numpy(), [len(f[0]) for f in found])
                pos, n, key, content = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pd.DataFrame({"key": key, "content": content, "doc_id": ids, "pos": pos, "n": n})

    same = Window.partitionBy("key", "content")
    alike = Window.partitionBy("key")
    marks = (
        texts.mapInPandas(cut, "key long, content long, doc_id long, pos int, n int")
        .repartition("key")
        .withColumn("first", F.min("doc_id").over(same))
        .withColumn("mixed", F.min("content").over(alike) != F.max("content").over(alike))
        .where("doc_id > first OR mixed")
        .select("doc_id", "pos", "n", F.when(F.col("doc_id") == F.col("first"), F.col("key")).alias("key"))
    )
    marks = stored(marks, "repeats")

    unsettled = marks.where("key IS NOT NULL")
    total = unsettled.agg(F.sum(F.col("n") + length - 1)).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    wanted = _dealt(unsettled, blocks).groupBy("doc_id").agg(F.collect_list(F.struct("pos", "n", "block", "split")).alias("x"))
    fetched = (
        texts.join(wanted, "doc_id")
        .select("doc_id", "text", F.inline("x"))
        .select("block", "split", "doc_id", "pos", F.substring("text", F.col("pos") + 1, F.col("n") + length - 1).alias("bytes"))
    )
    compared = stored(
        fetched.groupBy("block").applyInPandas(lambda b: _compare(b, length), "doc_id long, pos int, n int, a long, b long"), "repeats"
    )
    open_ = compared.where("a IS NOT NULL")
    firsts = open_.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    later = open_.join(firsts, ["a", "b"]).where("doc_id > first")
    columns = ["doc_id", "pos", "n"]
    return marks.where("key IS NULL").select(*columns).union(compared.where("a IS NULL").select(*columns)).union(later.select(*columns))


def remove_repeats(docs: DataFrame, *, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for each row of ``docs`` (doc_id, text).

    ``removed`` has the (start, end) of each maximal run of bytes that goes, ``kept`` the
    bytes that are left, joined; a cut may split a character, so they are binary. Null
    texts are empty. doc_id has to be unique; a row without one is kept whole and takes
    no part in comparing.
    """
    runs = repeated_strings(docs, length=length).groupBy("doc_id").agg(F.collect_list("pos").alias("pos"), F.collect_list("n").alias("n"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))

    @F.pandas_udf("start array<int>, end array<int>, kept binary")
    def without(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for data, pos, n in zip(texts, starts, counts, strict=True):
            if pos is None:
                rows.append(([], [], data))
                continue
            change = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(change, pos, 1)
            np.add.at(change, pos + n + length - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            rows.append((edges[::2], edges[1::2], np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["start", "end", "kept"])

    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).join(runs, "doc_id", "left")
    found = joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), without("text", "pos", "n").alias("x"))
    spans = F.arrays_zip(F.col("x.start").alias("start"), F.col("x.end").alias("end"))
    return found.select("doc_id", "n_bytes", spans.alias("removed"), F.col("x.kept").alias("kept"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    found = remove_repeats(table(spark, data_dir, "documents"))
    kept = F.octet_length("kept").cast("long")
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - kept).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
