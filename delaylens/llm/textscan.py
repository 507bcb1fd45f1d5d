"""Vectorised scanning of many texts at once, shared by the operators that read whole corpora in Arrow batches.

Texts stay in the UTF-8 buffer that Arrow hands over; words are runs of bytes other than ASCII white space
(space, tab, newline, vertical tab, form feed, carriage return), and their 64-bit hashes come from prefix sums,
so the cost per byte does not depend on word or text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
CHUNK_BYTES = 2_000_000
BLOCK_RANGES = 16_384

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; kept for the next call."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 1 << 16)
        both = []
        for factor in (base, pow(base, -1, 1 << 64)):
            row = np.full(size, factor, dtype=np.uint64)
            row[0] = 1
            both.append(np.cumprod(row, dtype=np.uint64))
        _powers[base] = (both[0], both[1])
    return _powers[base]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each of the ascending ranges, the same wherever the range lies.

    Ranges are taken in blocks, so that prefix sums stay small and in cache.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    for i in range(0, len(starts), BLOCK_RANGES):
        first, last = starts[i : i + BLOCK_RANGES], ends[i : i + BLOCK_RANGES]
        part = values[first[0] : last[-1]].astype(np.uint64) + np.uint64(1)
        power, inverse = powers(base, len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * power[: len(part)], out=sums[1:])
        out[i : i + BLOCK_RANGES] = (sums[last - first[0]] - sums[first - first[0]]) * inverse[first - first[0]]
    return mix(out)


@dataclass
class Texts:
    """Consecutive texts in one byte buffer; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def encoded(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """All words of some texts in order: byte range, text number and hash."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray

    def counts(self, texts: Texts) -> np.ndarray:
        return np.bincount(self.row, minlength=len(texts))


def whole(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of an Arrow string column; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return Texts(0, np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64))
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return Texts(0, raw[ends[0] : ends[-1]], ends - ends[0])


def chunks(column: pa.Array | pa.ChunkedArray, most: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's texts in runs of about `most` bytes; a longer text makes a run of its own."""
    texts = whole(column)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(texts.offsets, texts.offsets[at] + most, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        lo, hi = texts.offsets[at], texts.offsets[end]
        yield Texts(at, texts.data[lo:hi], texts.offsets[at : end + 1] - lo)
        at = end


def split_words(texts: Texts, separators: np.ndarray = SPACE) -> Words:
    """The words of every text; a word never runs on into the next text."""
    solid = ~separators[texts.data]
    edge = np.zeros(len(solid) + 1, dtype=bool)
    edge[texts.offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~solid[:-1]
    after[:-1] |= ~solid[1:]
    starts, ends = np.flatnonzero(solid & before), np.flatnonzero(solid & after) + 1
    row = np.searchsorted(texts.offsets, starts, side="right") - 1
    hashes = range_hashes(texts.data, starts, ends, BYTE_BASE)
    return Words(starts, ends, row, hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of `size` consecutive words of one text."""
    last = len(words.row) - size + 1
    if last <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    at = np.flatnonzero(words.row[:last] == words.row[size - 1 :])
    return at, range_hashes(words.hashes, at, at + size, WORD_BASE)
