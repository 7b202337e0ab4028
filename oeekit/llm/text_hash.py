"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a maximal run of bytes other than space and the controls 0x09 to 0x0D. Texts are
read in blocks of about BLOCK bytes, so memory stays bounded however long a text is; a block
ends between two rows or, inside a long row, between two words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODE = mix64(np.arange(1, 257, dtype=np.uint64))
_CODE_LOWER = _CODE.copy()
_CODE_LOWER[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base & _MASK, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Words(NamedTuple):
    """The words of rows first_row to first_row + len(counts) - 1 of a column, in order.

    counts has the words of each row; a long row continues over several blocks. starts and
    ends are byte positions in data, and so are bounds, where each row begins and the last ends.
    """

    first_row: int
    counts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets in them; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), at


def word_blocks(column: pa.Array, fold_case: bool) -> Iterator[Words]:
    """Words of every row of a string column, block by block; fold_case hashes A-Z as a-z."""
    if len(column) == 0:
        return
    data, at = text_buffer(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK, "right")) - 1)
        lo, hi = int(at[row]), int(at[last])
        if hi - lo <= 2 * BLOCK:
            yield _words(data[lo:hi], at[row : last + 1] - lo, row, fold_case)
        else:
            while lo < hi:
                cut = _word_gap(data, lo, hi)
                yield _words(data[lo:cut], np.array([0, cut - lo]), row, fold_case)
                lo = cut
        row = last


def _word_gap(data: np.ndarray, lo: int, hi: int) -> int:
    """The first place between two words at or after lo + BLOCK, hi at most."""
    at = lo + BLOCK
    while at < hi:
        gaps = np.flatnonzero(_SPACE[data[at : at + BLOCK]])
        if len(gaps):
            return min(hi, at + int(gaps[0]))
        at += BLOCK
    return hi


def _words(data: np.ndarray, rows: np.ndarray, first_row: int, fold_case: bool) -> Words:
    word = ~_SPACE[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = rows[(rows > 0) & (rows < len(data))]
    starts[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    size = 1 << max(21, int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CODE_LOWER if fold_case else _CODE)[data] * power[: len(data)], out=total[1:])
    hashes = mix64((total[ends] - total[starts]) * inverse[starts])
    return Words(first_row, np.diff(np.searchsorted(starts, rows)), hashes, starts, ends, data, rows)


def row_words(column: pa.Array, fold_case: bool) -> Iterator[tuple[int, np.ndarray]]:
    """The word hashes of each row in turn, whole rows whatever their length."""
    row, parts = 0, []
    for block in word_blocks(column, fold_case):
        cuts = np.cumsum(block.counts)[:-1]
        for i, hashes in enumerate(np.split(block.hashes, cuts)):
            if block.first_row + i != row:
                yield row, np.concatenate(parts) if len(parts) > 1 else parts[0]
                row, parts = block.first_row + i, []
            parts.append(hashes)
    if parts:
        yield row, np.concatenate(parts) if len(parts) > 1 else parts[0]


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of each run of width words, sorted.

    Fewer words count as one run; no words give an empty set.
    """
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    total = np.full(n, np.uint64(min(len(words), width)))
    for i in range(min(len(words), width)):
        total += words[i : i + n] * np.uint64((_BASE * (2 * i + 3)) & _MASK)
    return np.unique(mix64(total))


class RecentRows:
    """Values computed for recent words, kept in a table of fixed size."""

    def __init__(self, width: int, dtype: type, bits: int = 18):
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.zeros((1 << bits, width), dtype)

    def get(self, words: Words, compute) -> np.ndarray:
        """One row of values for each word; compute(list of distinct words as bytes) gives
        those of words that aren't in the table."""
        slots = (words.hashes >> self.shift).astype(np.int64)
        out = self.values[slots]
        missing = np.flatnonzero(self.keys[slots] != words.hashes)
        if len(missing):
            new, first, back = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
            first = missing[first]
            raw = words.data.tobytes()
            rows = compute([raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())])
            out[missing] = rows[back]
            self.keys[slots[first]], self.values[slots[first]] = new, rows
        return out
