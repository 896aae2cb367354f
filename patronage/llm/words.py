"""Vectorised word work over Arrow string columns.

Words are maximal runs of characters other than ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return). All functions look at the
UTF-8 bytes of many texts at once, so a batch costs a few array passes instead
of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

BLOCK_BYTES = 2_000_000

_RANDOM = np.random.default_rng(20_011)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverse_powers
    while len(_powers) < n:
        step = len(_powers)
        up, down = (np.uint64(pow(b, step, 2**64)) for b in (_BASE, _BASE_INVERSE))
        _powers = np.concatenate([_powers, _powers * up])
        _inverse_powers = np.concatenate([_inverse_powers, _inverse_powers * down])
    return _powers, _inverse_powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; ``hashes`` are 64-bit
    word hashes; the words of text ``i`` are ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``, with their hashes.

    ``lower`` folds A-Z to a-z first. A word ends at the end of its text even
    where the next text follows without white space.
    """
    n = len(data)
    if lower:
        data = _LOWER[data]
    inside = np.ones(n + 2, dtype=bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[1:-1][cuts]
    stops[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split an Arrow string column into blocks of whole texts of about ``block_bytes``.

    Yields ``(first, last, data, offsets)`` for rows ``first:last``; offsets are
    relative to ``data``. NULL counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64, count=n + 1 + column.offset)[column.offset:]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` neighbouring words, whatever text they are in."""
    n = len(hashes)
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:n], out=sums[1:])
    return mix((sums[length:] - sums[:n - length + 1]) * down[:n - length + 1])


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` neighbouring words, and the bounds of each text's entries.

    A text with fewer words has its whole word sequence as its only entry; a
    text without words has none.
    """
    counts = np.diff(words.bounds)
    entries = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(entries)])
    if not bounds[-1]:
        return np.empty(0, dtype=np.uint64), bounds
    firsts = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], entries)
    limits = np.repeat(words.bounds[1:], entries)
    out = np.zeros(len(firsts), dtype=np.uint64)
    for k in range(size):
        at = firsts + k
        there = at < limits
        word = words.hashes[np.minimum(at, len(words.hashes) - 1)]
        out = np.where(there, mix(out + word + np.uint64(k + 1)), out)
    return out, bounds
