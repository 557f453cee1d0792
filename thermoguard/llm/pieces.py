"""Encoding texts to the piece ids of a SentencePiece BPE model, and decoding them.

The encoder is a Viterbi search that streams over the text. For every boundary it
keeps one backpointer: the last piece of the best encoding of the text so far. A
piece can follow another just when merging the two together would leave them apart,
and only one piece ending at a boundary can do so, which makes the path the one
that repeated merging gives. No piece is longer than the window, so only the
boundaries inside it can still be built upon; as soon as the paths from all of them
meet in one boundary, the ids before it are final and the text is forgotten.

If no piece of the model runs over the end of a word, paths always meet there. Words
are then encoded on their own and remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.llm.storage import table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Letters, or other characters, after word marks. Superscript digits aren't letters.
_WORD = re.compile(rf"{MARK}*(?:[^\W\d_¹²³]+|(?:[^\w{MARK}]|[\d_¹²³])+)|{MARK}+")
# Words remembered by a task: those that came up last.
REMEMBERED = 240_000
# Answers on neighbouring pieces remembered by a task before it starts afresh.
PAIRS_REMEMBERED = 1 << 18
# Texts whose ids are handed back to Spark together.
ROWS_AT_ONCE = 256


class PieceCodec:
    """Encoder and decoder for one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        plain = [not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)) for i in range(len(pieces))]
        self.ids = {p: i for i, p in enumerate(pieces) if plain[i]}
        self.rank = {p: -sp.get_score(i) for p, i in self.ids.items()}
        shared = Counter(self.rank.values())
        self.tied = {p for p, r in self.rank.items() if shared[r] > 1}
        self.window = max(map(len, self.ids), default=1)
        self.longer = ahocorasick.Automaton()
        self.follows: dict[str, dict[str, bool]] = {p: {} for p in self.ids if len(p) > 1}  # which pieces each can follow
        self.pairs = 0
        for p, after in self.follows.items():
            self.longer.add_word(p, (p, 1 - len(p), after))
        self.longer.make_automaton()
        bytes_of = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.fallback = bytes_of if all(map(sp.is_byte, bytes_of)) else None
        self.unknown = sp.unk_id()
        self.text_of = [
            bytes([int(p[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i) else " ⁇ ".encode() if sp.is_unknown(i) else p.replace(MARK, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.words = _WORD if all(_WORD.fullmatch(p) for p in self.ids) else None
        self.edges = cache(self._edges)  # one entry for each piece and single character
        self.word_ids = lru_cache(REMEMBERED)(lambda word: self._packed([word]))

    def _merges(self, parts: list[str]) -> Iterator[tuple[float, int]]:
        """Merge the neighbours that make the best piece, the leftmost of equals, again and again."""
        while pairs := [(self.rank[x], i) for i in range(len(parts) - 1) if (x := parts[i] + parts[i + 1]) in self.rank]:
            rank, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            yield rank, i

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """What stands at the left and the right edge of ``piece`` while it is merged.

        Each entry is (text, rank that made it, rank that ends it). None if merging the
        characters gives something else than the piece.
        """
        parts = list(piece)
        left, right = [(parts[0], -1.0)], [(parts[-1], -1.0)]
        for rank, i in self._merges(parts):
            if i == 0:
                left.append((parts[0], rank))
            if i == len(parts) - 1:
                right.append((parts[-1], rank))
        if len(parts) > 1:
            return None
        return tuple(
            [(text, made, after[1]) for (text, made), after in zip(side, [*side[1:], ("", np.inf)], strict=True)]
            for side in (left, right)
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both together gives just these two pieces.

        Something else comes out if texts that face each other at some time make a
        piece that is due before either is merged on its own side. Ranks that several
        pieces share don't tell the time, so pieces with such a rank are merged anew.
        """
        if left in self.tied or right in self.tied:
            parts = [*left, *right]
            for _ in self._merges(parts):
                pass
            return parts == [x for x in (left, right) if x]
        inner = self.edges(right)
        if inner is None or not left:
            return inner is not None
        rank = self.rank
        for a, made_a, end_a in self.edges(left)[1]:
            for b, made_b, end_b in inner[0]:
                if made_a < end_b and made_b < end_a:
                    due = rank.get(a + b)
                    if due is not None and due < end_a and due <= end_b:
                        return False
        return True

    def _judge(self, left: str, right: str) -> bool:
        """Find out whether both stay apart, and remember it."""
        if self.pairs >= PAIRS_REMEMBERED:
            for after in self.follows.values():
                after.clear()
            self.pairs = 0
        self.pairs += 1
        apart = self.follows[right][left] = self._stay_apart(left, right)
        return apart

    def _ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.fallback[b] for b in piece.encode()] if self.fallback else [self.unknown]

    def _extend(self, text: str, last: list[str], done: int) -> None:
        """Find the last pieces of the boundaries after ``done``; they start as single characters."""
        for end, (piece, start, after) in self.longer.iter(text, max(0, done - self.window)):
            if end >= done:
                left = last[end + start]
                try:
                    apart = after[left]
                except KeyError:
                    apart = self._judge(left, piece)
                if apart:
                    last[end + 1] = piece
                    done = end + 1  # no other piece can end here

    def stream(self, chunks: Iterable[str]) -> Iterator[int]:
        """Yield ids while reading; keeps no more than a chunk and a few windows of text."""
        return chain.from_iterable(self._final_ids(chunks))

    def _final_ids(self, chunks: Iterable[str]) -> Iterator[list[int]]:
        text, last, done = "", [""], 0  # last[i]: the piece that ends at boundary i of text
        for chunk in chunks:
            text += chunk
            last.extend(chunk)
            self._extend(text, last, done)
            if len(text) >= 4 * self.window:
                meeting = self._meeting(last)
                yield self._path(last, meeting)
                text, last = text[meeting:], last[meeting:]
            done = len(text)
        yield self._path(last, done)

    def _meeting(self, last: list[str]) -> int:
        """The boundary that the paths from all boundaries in the window have in common."""
        ends = set(range(len(last) - self.window, len(last)))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(last[end]))
        return ends.pop()

    def _path(self, last: list[str], end: int) -> list[int]:
        pieces = []
        while end > 0:
            piece = last[end]
            pieces.append(piece)
            end -= len(piece)
        pieces.reverse()
        try:
            return list(map(self.ids.__getitem__, pieces))
        except KeyError:
            return [i for p in pieces for i in self._ids(p)]

    def _packed(self, chunks: Iterable[str]) -> bytes:
        return array("i", self.stream(chunks)).tobytes()

    def encode(self, text: str | None) -> np.ndarray | None:
        if text is None:
            return None
        text, block, word_ids = self.library.normalize(text), 8 * self.window, self.word_ids
        words = [text] if self.words is None else self.words.findall(text)
        # Long words are read in blocks and not remembered.
        found = [word_ids(w) if len(w) <= block else self._packed(w[i : i + block] for i in range(0, len(w), block)) for w in words]
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids: Iterable[int] | None) -> str | None:
        if ids is None:
            return None
        texts, n = self.text_of, len(self.text_of)
        text = b"".join([texts[i] if 0 <= i < n else b"\xef\xbf\xbd" for i in ids]).decode(errors="replace")
        return text.removeprefix(" ")


def read_model(path: str | None = None) -> bytes:
    """The model file; by default the 32k BPE model in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def _whole(ids: np.ndarray) -> list[int]:
    """Ids as integers; missing ones become -1, which no model has."""
    return ids.tolist() if ids.dtype.kind == "i" else [-1 if pd.isna(i) else int(i) for i in ids]


@lru_cache(1)
def _codec(model: bytes) -> PieceCodec:
    """The codec of this Python process, which takes one task after the other."""
    return PieceCodec(model)


def encoder(spark: SparkSession, model: bytes):
    """Function of a text column that gives (ids, restored).

    ``restored`` tells whether decoding the ids gives the text back. Both are null for
    a null text; an empty text has no ids.
    """
    shared = spark.sparkContext.broadcast(model)

    # Arrow takes the arrays of ids as they are; on the way through pandas, Spark would make each id an object.
    @F.arrow_udf("ids array<int>, restored boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        try:
            for texts in batches:
                for at in range(0, len(texts), ROWS_AT_ONCE):
                    part = texts.slice(at, ROWS_AT_ONCE).to_pylist()
                    ids = [codec.encode(t) for t in part]
                    same = [None if t is None else codec.decode(x.tolist()) == t for t, x in zip(part, ids, strict=True)]
                    yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())], ["ids", "restored"])
        finally:
            codec.word_ids.cache_clear()  # the words go with the task; they take most of the memory

    return encode


def decoder(spark: SparkSession, model: bytes):
    """Function of an id column that gives its text.

    Null stays null; ids that the model lacks, and bytes that are no UTF-8, give the
    replacement character.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(shared.value)
        for ids in batches:
            yield pd.Series([None if x is None else codec.decode(_whole(x)) for x in ids], dtype=object)

    return decode


def with_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``ids``, ``n_ids`` and ``restored`` (decoding gives the text back) to ``docs`` (text).

    Columns with these names are replaced. For a null text all three are null.
    """
    coded = docs.withColumn("ids", encoder(docs.sparkSession, model)("text"))
    coded = coded.withColumns({"ids": F.col("ids.ids"), "restored": F.col("ids.restored")})
    return coded.withColumn("n_ids", F.when(F.col("ids").isNotNull(), F.size("ids").cast("long")))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document's whole text."""
    return with_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), read_model())
