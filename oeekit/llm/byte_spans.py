"""Spans of bytes in text columns, cut out and gathered with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from oeekit.llm.text_hash import text_buffer, word_blocks


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run of the given length, one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if total < 1 << 31 and (not total or starts.max() < 1 << 31) else np.int64
    out = np.repeat((starts - ends + lengths).astype(kind), lengths)
    out += np.arange(total, dtype=kind)
    return out


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans data[start:end] as a column of strings; they must be whole characters."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    body = np.ascontiguousarray(data[gathered(starts, lengths)])
    column = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(body))
    return column.cast(pa.string())


def translated(column: pa.Array, table: np.ndarray) -> pa.Array:
    """A string column with each byte replaced by its entry in `table`; nulls become empty."""
    data, at = text_buffer(column)
    body = table[data[at[0] : at[-1]]] if len(at) > 1 else data[:0]
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(at - at[0]), pa.py_buffer(body))


class WordRun(NamedTuple):
    """Words of successive rows: hash, row, and where each starts and ends in data."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def word_runs(column: pa.Array, size: int) -> Iterator[WordRun]:
    """The words of all rows, in runs of about `size` bytes of text; a long row may span several."""
    blocks, held = [], 0
    for block in word_blocks(column, fold_case=False):
        rows = np.repeat(block.first_row + np.arange(len(block.counts)), block.counts)
        blocks.append(WordRun(block.hashes, rows, block.starts + held, block.ends + held, block.data))
        held += len(block.data)
        if held >= size:
            yield WordRun(*map(np.concatenate, zip(*blocks)))
            blocks, held = [], 0
    if blocks:
        yield WordRun(*map(np.concatenate, zip(*blocks)))
