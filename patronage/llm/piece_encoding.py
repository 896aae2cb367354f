"""Texts as token ids of a SentencePiece BPE model, and back.

A BPE encoding is the one sequence of pieces in which no two neighbours would have merged
differently. So a text is encoded without merging it: take the longest piece at each place, keep
it if it stands beside the piece before it, and otherwise try shorter ones, going back where none
fits. Places from which no way leads on are marked, so that none is tried twice.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN = " ⁇ "
MAX_REMEMBERED = 200_000
SLICE_ROWS = 200

codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


class PieceEncoder:
    """Encodes texts with one model, as the sentencepiece library does.

    The model must be of type BPE with byte fallback, a leading space added to each text and no
    other normalisation.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.vocab_size()
        pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        self.end = vocabulary.eos_id()
        self._bytes = {int(pieces[i][3:5], 16): i for i in range(size) if vocabulary.is_byte(i)}
        if len(self._bytes) < 256:
            raise ValueError("the model has no byte fallback")
        self._ids = {p: i for i, p in enumerate(pieces) if not (
            vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))}
        self._scores = {p: vocabulary.get_score(i) for p, i in self._ids.items()}
        self._halves = {p: halves for p in self._ids if (halves := self._last_merge(p))}
        self._shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if n == 1 or p[:n] in self._halves), "")
                         for p in self._halves}
        self._matches = ahocorasick.Automaton()
        for piece in self._halves:
            self._matches.add_word(piece, len(piece) - 1)
        self._matches.make_automaton()

        # No piece crosses a line break or goes on with a space after another character, so the parts
        # between such places are encoded alone, and repeated words only once.
        crossing = any("\n" in p or SPACE in p.lstrip(SPACE) for p in self._ids)
        self._parts = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self._encoded: dict[str, bytes] = {}
        self._seldom: dict[str, bytes] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merge last when ``piece`` is made; None if merging never makes it.

        Merges go by score, the best first, leftmost among equals. A single character has empty halves.
        """
        parts, halves = list(piece), ("", "")
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return None
            at = scores.index(best)
            halves = parts[at], parts[at + 1]
            parts[at:at + 2] = ["".join(halves)]
        return halves

    def _stand_apart(self, left: str, right: str) -> bool:
        """Whether two neighbours stay as they are when their joint text is merged.

        Their merges are undone, the last one first. At each step the two parts that meet between them must
        not form a piece that comes before the merge just undone.
        """
        pair, scores, limit, from_left = (left, right), self._scores, -np.inf, True
        while True:
            joint = scores.get(left + right)
            if joint is not None and (joint > limit or (joint == limit and not from_left)):
                apart = False
                break
            score_left = scores[left] if len(left) > 1 else np.inf
            score_right = scores[right] if len(right) > 1 else np.inf
            if score_left == score_right == np.inf:
                apart = True
                break
            from_left = score_left < score_right
            if from_left:
                limit, left = score_left, self._halves[left][1]
            else:
                limit, right = score_right, self._halves[right][0]
        if len(self._apart) >= MAX_REMEMBERED:
            self._apart.clear()
        self._apart[pair] = apart
        return apart

    def _pieces(self, text: str) -> list[str]:
        """The pieces of a text, found without merging it."""
        size, apart, shorter = len(text), self._apart, self._shorter
        longest = list(range(1, size + 1))  # where the longest piece from each place ends
        for last, before in self._matches.iter(text):
            longest[last - before] = last + 1  # matches come by their ends, so the longest is last
        failed = bytearray(size + 1)
        found: list[str] = []
        left, end = "", 0
        while end < size:
            start, end = end, longest[end]
            piece = text[start:end]
            while failed[end] or left and not (
                    apart[left, piece] if (left, piece) in apart else self._stand_apart(left, piece)):
                while not (piece := shorter.get(piece, "")):
                    failed[start] = 1
                    piece = found.pop()
                    left = found[-1] if found else ""
                    start -= len(piece)
                end = start + len(piece)
            found.append(piece)
            left = piece
        return found

    def _part_ids(self, part: str) -> bytes:
        """The ids of one part of a text as 32-bit numbers.

        Once ``MAX_REMEMBERED`` parts are known, those that don't recur are forgotten.
        """
        if len(self._encoded) >= MAX_REMEMBERED:
            self._encoded, self._seldom = {}, self._encoded
        if part in self._seldom:
            self._encoded[part] = self._seldom[part]
            return self._encoded[part]
        pieces, known = self._pieces(part), self._ids
        try:
            ids = [known[piece] for piece in pieces]
        except KeyError:
            ids = [i for piece in pieces for i in (
                [known[piece]] if piece in known else [self._bytes[b] for b in piece.encode()])]
        packed = array("i", ids).tobytes()
        if len(part) < 100:
            self._encoded[part] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, with the end id last."""
        spaced = SPACE + text.replace(" ", SPACE) if text else ""
        packed = [self._encoded.get(part) or self._part_ids(part) for part in self._parts.findall(spaced)]
        packed.append(np.int32(self.end).tobytes())
        return np.frombuffer(b"".join(packed), dtype=np.int32)


class PieceDecoder:
    """Turns ids of one model into text, as the sentencepiece library does."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.vocab_size()
        pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        surfaces = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in range(size):
            if vocabulary.is_byte(i):
                surfaces[i] = bytes([int(pieces[i][3:5], 16)])
            elif vocabulary.is_control(i):
                surfaces[i] = b""
            elif vocabulary.is_unknown(i):
                surfaces[i] = UNKNOWN.encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._silent = np.array([not s for s in surfaces])
        self._spaced = np.array([p.startswith(SPACE) for p in pieces])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of many id sequences ``ids[bounds[i]:bounds[i + 1]]``."""
        taken = self._surfaces.take(pa.array(ids))
        _, offsets, data = taken.buffers()
        starts = np.frombuffer(offsets, dtype=np.int64, count=len(ids) + 1)[bounds]
        data = memoryview(data) if data is not None else memoryview(b"")
        heard = np.append(np.flatnonzero(~self._silent[ids]), len(ids))
        firsts = heard[np.searchsorted(heard, bounds[:-1])]
        texts = []
        for first, last, start, end in zip(firsts, bounds[1:], starts, starts[1:]):
            skip = int(first < last and self._spaced[ids[first]])
            texts.append(str(data[start + skip:end], "utf-8", "each-byte"))
        return texts


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, made once per process, with all that it remembers."""
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def decoder(model: bytes) -> PieceDecoder:
    """The decoder of a model, made once per process."""
    return PieceDecoder(model)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that little more than the longest text is held at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of every text of ``docs`` (doc_id, text), as (doc_id, ids).

    ``model`` is the content of a SentencePiece model file. An end id closes each sequence; NULL
    and empty texts have no other. Every row is encoded by itself, so repeated rows, missing ids
    and other columns change nothing.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch in _slices(batches):
            rows = [pieces.encode(text.as_py() or "") for text in batch.column(1)]
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*rows, np.empty(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """The text of every id sequence of ``encoded`` (doc_id, ids), as (doc_id, ids, text).

    Control ids give no text, and bytes that form no character give U+FFFD each. NULL counts as an
    empty sequence.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = decoder(model)
        for batch in _slices(batches):
            lists = batch.column(1)
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            texts = pieces.decode(lists.flatten().to_numpy(zero_copy_only=False), bounds.astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids"))
    return rows.mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
