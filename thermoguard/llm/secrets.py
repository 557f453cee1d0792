"""Finding credentials in texts, also under layers of encoding.

A text is scanned for three kinds of secrets: ``assign`` (a password, token or key
given a value), ``access`` (cloud access key ids) and ``hex`` (long lower-case
hexadecimal strings). Then a worklist unwraps what is encoded in it: percent
escapes, Unicode escapes, and base64, whose bytes may be compressed by zlib or
gzip. Each layer that this gives is scanned and unwrapped in turn, until nothing
new appears; a layer seen before at the same place is not taken up again. What is found
in a layer is reported at the characters of the original text that it was decoded from.
"""

from __future__ import annotations

import binascii
import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.llm.storage import table

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPED = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
# Several lines of base64, as tools wrap it: at least 60 characters, then a line break.
_WRAPPED = re.compile(r"(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]+")
_LINE = re.compile(r"[A-Za-z0-9+/]+")
# How gzip and zlib streams begin.
_PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")
# Every secret, and every code that hides one, is at least so long and has no other characters.
_PRINTED = re.compile(rb"[\x20-\x7e]{12,}")
REPLACEMENT = "<removed>"

Span = tuple[int, int, int]  # start, place in KINDS, exclusive end


def plain_secrets(text: str) -> set[Span]:
    """Secrets that stand in ``text`` as it is, by code points."""
    found = {(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6}
    found.update((m.start(), 1, m.end()) for m in _ACCESS.finditer(text))
    found.update((m.start(), 2, m.end()) for m in _HEX.finditer(text))
    return found


def _replaced(text: str, pieces: Iterator[tuple[int, int, str, list[int]]]) -> tuple[str, np.ndarray, np.ndarray] | None:
    """``text`` with each piece (start, end, its decoded text, places of its characters)."""
    out, starts, ends, at = [], [], [], 0
    for start, end, decoded, places in pieces:
        out += [text[at:start], decoded]
        starts += [np.arange(at, start, dtype=np.int32), np.array(places[:-1], dtype=np.int32)]
        ends += [np.arange(at + 1, start + 1, dtype=np.int32), np.array(places[1:], dtype=np.int32)]
        at = end
    if not out:
        return None
    starts.append(np.arange(at, len(text), dtype=np.int32))
    ends.append(np.arange(at + 1, len(text) + 1, dtype=np.int32))
    return "".join([*out, text[at:]]), np.concatenate(starts), np.concatenate(ends)


def _percent(text: str) -> Iterator[tuple[int, int, str, list[int]]]:
    """Percent escapes; bytes that are no UTF-8 become one replacement character each."""
    for m in _PERCENT.finditer(text):
        data, decoded = bytes.fromhex(m[0].replace("%", "")), ""
        sizes = [m.start()]
        while data:
            try:
                good, bad = data.decode(), 0
            except UnicodeDecodeError as broken:
                good, bad = data[: broken.start].decode(), 1
            own = good.encode()
            decoded += good + "\ufffd" * bad
            sizes += [3 * len(c.encode()) for c in good] + [3] * bad
            data = data[len(own) + bad :]
        yield m.start(), m.end(), decoded, np.cumsum(sizes).tolist()


def _escaped(text: str) -> Iterator[tuple[int, int, str, list[int]]]:
    for m in _ESCAPED.finditer(text):
        c = int(m[1] or m[2], 16)
        yield m.start(), m.end(), "�" if 0xD800 <= c < 0xE000 else chr(c), [m.start(), m.end()]


def _unpacked(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Contents of the compressed streams in ``data``, also of those in one another, with their places."""
    seen, work = set(), [(data, None)]
    while work:
        packed, place = work.pop()
        at = 0
        while m := _PACKED.search(packed, at):
            at = m.start() + 1
            stream = zlib.decompressobj(wbits=47)
            try:
                content = stream.decompress(memoryview(packed)[m.start() :])
            except zlib.error:
                continue
            end = len(packed) - len(stream.unused_data)
            if stream.eof:
                at = end
            own = place or (m.start(), end)
            if content and (content, own) not in seen:
                seen.add((content, own))
                work.append((content, own))
                yield *own, content


def _runs(text: str) -> Iterator[tuple[str, np.ndarray]]:
    """Base64 runs with the places of their characters; also lines of one length, joined."""
    for m in _BASE64.finditer(text):
        yield m[0], np.arange(m.start(), m.end() + 1)
    for m in _WRAPPED.finditer(text):
        places = [np.arange(line.start(), line.end()) + m.start() for line in _LINE.finditer(m[0])]
        yield "".join(_LINE.findall(m[0])), np.concatenate([*places, [m.end()]])


def _base64(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Printed text in each base64 run, with the places that its characters come from.

    Words, paths and names may join a run at both ends. So it is read from each of its
    first four characters, one of which is in step with the code, wherever that begins.
    """
    for found, places in _runs(text):
        run = found.replace("-", "+").replace("_", "/")
        for start in range(4):
            code = run[start : len(run) - ((len(run) - start) % 4 == 1)]
            data = binascii.a2b_base64(code + "=" * (-len(code) % 4))

            def ends(at: np.ndarray | int, start: int = start, places: np.ndarray = places) -> np.ndarray:
                return places[start - (-at * 4 // 3) - 1] + 1

            for printed in _PRINTED.finditer(data):
                at = np.arange(printed.start(), printed.end() + 1)
                yield printed[0].decode(), places[start + at[:-1] * 4 // 3], ends(at[1:])
            for a, b, content in _unpacked(data):
                for printed in _PRINTED.finditer(content):
                    n = len(printed[0])
                    yield printed[0].decode(), np.full(n, places[start + a * 4 // 3]), np.full(n, ends(b))


def find_in(text: str | None) -> tuple[set[Span], set[Span]]:
    """Secrets that stand in the text as it is, and those only found by decoding."""
    text = text or ""
    plain = plain_secrets(text)
    decoded: set[Span] = set()
    seen, work = set(), [(text, None, None)]
    while work:
        layer, starts, ends = work.pop()
        if starts is not None:
            decoded.update((int(starts[a]), kind, int(ends[b - 1])) for a, kind, b in plain_secrets(layer))
        inner = [x for x in (_replaced(layer, _percent(layer)) if "%" in layer else None, _replaced(layer, _escaped(layer)) if "\\" in layer else None) if x]
        for found, a, b in [*inner, *_base64(layer)]:
            if starts is not None:
                a, b = starts[a], ends[b - 1]
            place = found, sha256(np.ascontiguousarray([a, b])).digest()
            if place not in seen:
                seen.add(place)
                work.append((found, a, b))
    return plain, decoded - plain


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to ``docs`` (text), replacing a column of that name.

    An array of (start, kind, end, decoded) in order: places count code points from
    0, ``end`` is exclusive, ``kind`` is a place in KINDS, and ``decoded`` tells whether
    the secret only shows after decoding. Null and empty texts have none.
    """

    @F.pandas_udf("start array<int>, kind array<int>, end array<int>, decoded array<boolean>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain, decoded = find_in(text)
            spans = sorted([(*s, False) for s in plain] + [(*s, True) for s in decoded])
            rows.append([list(x) for x in zip(*spans, strict=True)] if spans else [[], [], [], []])
        return pd.DataFrame(rows, columns=["start", "kind", "end", "decoded"])

    parts = [F.col(f"secrets.{c}").alias(c) for c in ("start", "kind", "end", "decoded")]
    return docs.withColumn("secrets", scan("text")).withColumn("secrets", F.arrays_zip(*parts))


def remove_secrets(docs: DataFrame) -> DataFrame:
    """Put ``<removed>`` in place of each secret in ``docs.text``; overlapping ones share it."""

    @F.pandas_udf("string")
    def without(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _without(t) for t in texts], dtype=object)

    return docs.withColumn("text", without("text"))


def _without(text: str) -> str:
    plain, decoded = find_in(text)
    kept, at, last = [], 0, -1
    for start, _, end in sorted(plain | decoded):
        if start > last:
            kept += [text[at:start], REPLACEMENT]
        at = last = max(at, end)
    return "".join([*kept, text[at:]])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and places of the plain ones, and all places."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, KINDS))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    plain = F.filter("secrets", lambda s: ~s["decoded"])

    def count(kind: int) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(len(KINDS))]
    return found.select("doc_id", *counts, F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
