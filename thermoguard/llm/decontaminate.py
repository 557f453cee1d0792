"""Finding and removing benchmark passages in documents with a generalised suffix automaton.

The automaton is built from the words of all test items and recognises every run
of words that occurs in any of them. A document's words are streamed through it
once, which gives the longest run ending at each word. A run of at least
``window`` words, or a whole item that is shorter than that, marks its words as
hit and names the items that hold it.

Words are lower-cased (A-Z) runs of digits, letters a-z and non-ASCII characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.llm.storage import stored, table

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class PassageAutomaton:
    """Suffix automaton of several texts; reports windows of ``window`` words and short texts.

    Each text comes with the names of all items that hold it.
    """

    def __init__(self, items: Sequence[tuple[Sequence[str], bytes | None]], window: int):
        self.window, self.vocabulary = window, {}
        self.names = [names for names, _ in items]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        listed = []
        for place, (_, text) in enumerate(items):
            tokens = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            if tokens:
                listed.append((place, tokens))
                last = 0
                for t in tokens:
                    last = self._extend(last, t)
        # Places of the texts that hold the window ending in a state, and of the short
        # texts that are a state's suffix, with their lengths.
        self.holders: dict[int, set] = {}
        self.short: dict[int, set] = {}
        for place, tokens in listed:
            v = 0
            for n, t in enumerate(tokens, 1):
                v = self.next[v][t]
                if n >= window:
                    self.holders.setdefault(self._window_state(v), set()).add(place)
            if len(tokens) < window:
                self.short.setdefault(v, set()).add((len(tokens), place))
        for v in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if above := self.short.get(self.link[v]):
                self.short[v] = self.short.get(v, set()) | above

    def _extend(self, last: int, t: int) -> int:
        nxt, link, length = self.next, self.link, self.length
        if t in nxt[last]:
            q = nxt[last][t]
            return q if length[q] == length[last] + 1 else self._split(last, q, t)
        new = self._state({}, length[last] + 1, 0)
        p = last
        while p != -1 and t not in nxt[p]:
            nxt[p][t] = new
            p = link[p]
        if p != -1:
            q = nxt[p][t]
            link[new] = q if length[q] == length[p] + 1 else self._split(p, q, t)
        return new

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, q: int, t: int) -> int:
        copy = self._state(dict(self.next[q]), self.length[p] + 1, self.link[q])
        self.link[q] = copy
        while p != -1 and self.next[p].get(t) == q:
            self.next[p][t] = copy
            p = self.link[p]
        return copy

    def _window_state(self, v: int) -> int:
        while self.length[self.link[v]] >= self.window:
            v = self.link[v]
        return v

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Hit words as [start, end) spans in order, and the names of the items found."""
        nxt, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        spans: list[list[int]] = []
        found: set[int] = set()
        v = run = 0
        for i, t in enumerate(map(self.vocabulary.get, words)):
            if t is None:
                v = run = 0
                continue
            to = nxt[v].get(t)
            while to is None and v:
                v = link[v]
                run = length[v]
                to = nxt[v].get(t)
            if to is None:
                run = 0
                continue
            v = to
            run += 1
            if run < window and v not in short:
                continue
            hit = 0
            if run >= window:
                hit = run
                found |= self.holders[self._window_state(v)]
            for n, place in short.get(v, ()):
                if n <= run:
                    hit = max(hit, n)
                    found.add(place)
            if hit:
                start = i + 1 - hit
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append([start, i + 1])
        return spans, {name for place in found for name in self.names[place]}


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _scanner(shared: Broadcast):
    """Function of text and earlier hits that adds the hits of a broadcast automaton."""

    @F.pandas_udf("n long, a array<int>, b array<int>, items array<string>")
    def scan(
        batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]
    ) -> Iterator[pd.DataFrame]:
        automaton = shared.value
        for texts, starts, ends, names in batches:
            rows = []
            for text, a, b, known in zip(texts, starts, ends, names, strict=True):
                words = words_of(text)
                spans, found = automaton.scan(words)
                if len(a):
                    spans = _merged(spans + [list(x) for x in zip(a.tolist(), b.tolist(), strict=True)])
                found = sorted(found | set(known))
                rows.append((len(words), [x[0] for x in spans], [x[1] for x in spans], found))
            yield pd.DataFrame(rows, columns=["n", "a", "b", "items"])

    return scan


def _folded_items(items: DataFrame, window: int, most: int) -> DataFrame:
    """(names, text, size): each distinct text once, with the ids of the items that hold it.

    Items of over ``most`` words are cut into texts that overlap by a word less than a
    window, so that no window is lost. Ids of copies are dealt to several rows, which keeps
    each near ``most`` ids. ``size`` counts the words and ids of a row.
    """
    step = max(1, most - window + 1)

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        found = map(words_of, texts)
        return pd.Series([[b" ".join(w[i : i + step + window - 1]) for i in range(0, max(1, len(w) - window + 1), step) if w] for w in found], dtype=object)

    texts = stored(items.select(F.col("item_id").cast("string"), F.explode(cut(F.col("text").cast("binary"))).alias("text")), "decontaminate")
    deal = F.pmod(F.xxhash64("item_id"), F.lit(-(-texts.count() // most) or 1))
    folded = texts.groupBy("text", deal.alias("deal")).agg(F.collect_set("item_id").alias("names"))
    words = F.size(F.split(F.col("text").cast("string"), " "))
    return stored(folded.select("names", "text", "deal", (words + F.size("names")).cast("long").alias("size")), "decontaminate")


def find_passages(
    docs: DataFrame, items: DataFrame, *, window: int = 10, words_per_automaton: int = 200_000
) -> DataFrame:
    """Add what ``docs`` (text) share with ``items`` (item_id, text).

    New columns, which replace any of the same name: ``n_words``; ``hit_from`` and
    ``hit_to``, the hit runs of words as arrays of starts and exclusive ends;
    ``hit_items``, the distinct ids, as sorted strings, of the items found. Null and
    empty texts have no words. An item without words is never found; one without an
    id still marks its words as hit.

    Equal items are folded into one. Items are dealt by a hash to as many automata as keep
    each near ``words_per_automaton`` words and ids, so that the broadcast automaton has a
    bounded size; the documents are read once for each.
    """
    items = _folded_items(items, window, max(window, words_per_automaton // 10))
    parts = -(-(items.agg(F.sum("size")).first()[0] or 1) // words_per_automaton)
    none = F.array().cast("array<int>")
    docs = docs.withColumns({"n_words": F.lit(0).cast("long"), "hit_from": none, "hit_to": none, "hit_items": F.array().cast("array<string>")})
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text", "deal"), F.lit(parts)) == part).select("names", "text").collect()  # near words_per_automaton
        shared = docs.sparkSession.sparkContext.broadcast(PassageAutomaton([tuple(r) for r in own], window))
        docs = docs.withColumn("hit_items", _scanner(shared)(F.col("text").cast("binary"), "hit_from", "hit_to", "hit_items"))
        docs = docs.withColumns({"n_words": F.col("hit_items.n"), "hit_from": F.col("hit_items.a"), "hit_to": F.col("hit_items.b"), "hit_items": F.col("hit_items.items")})
        if part + 1 < parts:
            docs = stored(docs, "decontaminate")
    return docs


def hit_words() -> Column:
    """Number of hit words, from the columns that ``find_passages`` adds."""
    lengths = F.zip_with("hit_from", "hit_to", lambda a, b: (b - a).cast("long"))
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda s, x: s + x)


def _without(text: bytes | None, starts: Sequence[int], ends: Sequence[int]) -> str | None:
    if text is None or not len(starts):
        return None if text is None else text.decode()
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for a, b in zip(starts, ends, strict=True):
        kept.append(text[at : places[a][0]])
        at = places[b - 1][1]
    return b"".join([*kept, text[at:]]).decode()


def remove_passages(docs: DataFrame, items: DataFrame, *, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Cut test passages out of ``docs.text``; drop documents that consist mostly of them.

    A document goes when more than ``max_coverage`` of its words are hit. All others
    keep their columns, and a text without a passage stays as it is.
    """

    @F.pandas_udf("string")
    def without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series(list(map(_without, texts, starts, ends)), dtype=object)

    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    found = find_passages(docs.select("text", rest), items, window=window)
    cut = without(F.col("text").cast("binary"), "hit_from", "hit_to")
    return found.where(hit_words() <= F.col("n_words") * max_coverage).select(
        *[cut.alias(c) if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns]
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and of which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        (F.size("hit_from") > 0).alias("contaminated"),
    )
