"""Packing tokenised documents into sequences of a fixed length.

Each task keeps a few windows open. A document that is longer than a window fills whole ones;
its rest goes to the fullest window that still holds it. When none does, the fullest window is
closed; if its gap is worth a cut, the first tokens of the rest fill it. Windows that remain at
the end of a task are poured together, and the last one of each task is merged with those of
other tasks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeekit.llm.text_hash import RecentRows, word_blocks
from oeekit.llm.word_tokens import WordTokenizer
from oeekit.plans.scratch import materialize
from oeekit.sources.tables import read_table

#: Windows that a task keeps open, and the smallest gap that a cut fills.
OPEN_WINDOWS, LEAST_CUT = 32, 16
#: Ids of a word that the table of recent words holds; longer words are encoded each time.
SHORT = 8
#: Tasks whose last windows are merged together.
MERGED_TASKS = 4096


class WordEncoder:
    """Token ids of texts under a tokenizer that never joins tokens across white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = WordTokenizer(path)
        self.recent = RecentRows(SHORT + 1, np.uint16, bits=20)

    def _encode(self, words: list[bytes]) -> np.ndarray:
        """For each word its number of ids, SHORT + 1 at most, and its first SHORT ids."""
        ids, starts, ends = self.tokenizer.of_words(words)
        rows = np.zeros((len(words), SHORT + 1), np.uint16)
        rows[:, 0] = np.minimum(ends - starts, SHORT + 1)
        for i in range(SHORT):
            has = ends - starts > i
            rows[has, i + 1] = ids[starts[has] + i]
        return rows

    def rows(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """(row, ids) for each row with words; a very long text comes in several parts."""
        for words in word_blocks(column, fold_case=False):
            found = self.recent.get(words, self._encode)
            lengths = found[:, 0].astype(np.int64)
            ids = found[:, 1:][np.arange(SHORT) < lengths[:, None]].astype(np.uint32)
            long = np.flatnonzero(lengths > SHORT)
            if len(long):
                ends = np.cumsum(np.minimum(lengths, SHORT))
                parts, at = [], 0
                for i in long.tolist():
                    text = words.data[words.starts[i] : words.ends[i]].tobytes().decode("utf-8", "replace")
                    whole = self.tokenizer.of_text(text)
                    parts += [ids[at : ends[i] - SHORT], np.array(whole, np.uint32)]
                    at, lengths[i] = ends[i], len(whole)
                ids = np.concatenate([*parts, ids[at:]])
            stops = np.cumsum(np.concatenate([[0], lengths]))[np.cumsum(words.counts)]
            at = 0
            for i, stop in enumerate(stops.tolist()):
                if stop > at:
                    yield words.first_row + i, ids[at:stop]
                at = stop


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker, which keeps its recent words from task to task."""
    return WordEncoder(path)


class Packer:
    """Bounded-space best-fit packing of token runs into windows of `length` ids."""

    def __init__(self, length: int, first_window: int, with_ids: bool):
        self.length, self.next_window, self.with_ids = length, first_window, with_ids
        self.windows: list[list] = []  # [ids so far, pieces]
        self.out: list[tuple] = []

    def close(self, window: list, last: bool = False) -> None:
        at = 0
        for doc, start, total, ids in window[1]:
            kept = ids if self.with_ids else None
            self.out.append((doc, start, total, zlib.crc32(ids.tobytes()), self.next_window, at, last, len(ids), kept))
            at += len(ids)
        self.next_window += 1

    def add(self, doc: int, start: int, total: list[int], ids: np.ndarray) -> None:
        """Place a run of ids; total is a list that holds the document's number of ids at the end."""
        while len(ids):
            room = self.length - len(ids)
            window = max((w for w in self.windows if w[0] <= room), key=lambda w: w[0], default=None)
            if room <= 0 or window is None and len(self.windows) < OPEN_WINDOWS:
                window = [0, []]
                self.windows.append(window)
            elif window is None:
                window = max(self.windows, key=lambda w: w[0])
            taken = min(len(ids), self.length - window[0])
            if taken == len(ids) or taken >= LEAST_CUT:
                window[1].append((doc, start, total, ids[:taken].copy()))
                window[0] += taken
                start, ids = start + taken, ids[taken:]
                full = window[0] == self.length
            else:
                full = True
            if full:
                self.windows = [w for w in self.windows if w is not window]
                self.close(window)

    def pour(self) -> None:
        """Close the open windows, refilled so that only the last one has room."""
        whole = [0, []]
        for doc, start, total, ids in (piece for window in self.windows for piece in window[1]):
            while len(ids):
                taken = min(len(ids), self.length - whole[0])
                whole[1].append((doc, start, total, ids[:taken]))
                whole[0] += taken
                start, ids = start + taken, ids[taken:]
                if whole[0] == self.length:
                    self.close(whole)
                    whole = [0, []]
        if whole[0]:
            self.close(whole, last=True)
        self.windows = []

    def batch(self) -> pa.RecordBatch:
        """The pieces of closed windows so far."""
        doc, start, total, crc, window, at, last, size, ids = zip(*self.out) if self.out else [()] * 9
        self.out = []
        numbers = {"doc_id": doc, "start": start, "length": size, "ids_crc32": crc, "doc_tokens": [t[0] for t in total]}
        columns = {k: pa.array(v, pa.int64()) for k, v in (numbers | {"sequence_id": window, "offset": at}).items()}
        columns["last"] = pa.array(last, pa.bool_())
        if self.with_ids:
            columns["ids"] = pa.array([i.view(np.int32) for i in ids], pa.list_(pa.int32()))
        return pa.RecordBatch.from_pydict(columns)


def _packed(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to pieces in windows; `last` marks those of the task's last window."""
    encoder = word_encoder(tokenizer)
    packer = Packer(length, TaskContext.get().partitionId() << 32, with_ids)
    for batch in batches:
        parts = encoder.rows(batch.column(1))
        part = next(parts, None)
        for row, doc in enumerate(batch.column(0).to_pylist()):
            total, run = [0], np.zeros(0, np.uint32)
            while part is not None and part[0] == row:
                run = np.concatenate([run, part[1]])
                whole = len(run) - len(run) % length
                packer.add(doc, total[0], total, run[:whole])
                total[0], run = total[0] + whole, run[whole:]
                part = next(parts, None)
            packer.add(doc, total[0], total, np.append(run, np.uint32(end)))
            total[0] += len(run) + 1
            if len(packer.out) >= (1_000 if with_ids else 10_000):
                yield packer.batch()
    packer.pour()
    yield packer.batch()


def _merged(windows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Where the last windows of several tasks go: sequence_id, into, shift."""
    room: list[list[int]] = []
    out = []
    for window, filled in sorted(zip(windows.sequence_id, windows.filled), key=lambda w: (-w[1], w[0])):
        into = min((r for r in room if r[1] + filled <= length), key=lambda r: length - r[1], default=None)
        if into is None:
            into = [window, 0]
            room.append(into)
        out.append((window, into[0], into[1]))
        into[1] += filled
    return pd.DataFrame(out, columns=["sequence_id", "into", "shift"])


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Pack the token ids of all documents, each ended by `end_id`, into sequences of at most
    `length` ids.

    `tokenizer` is a tokenizer file that the executors can read and whose tokens never span
    white space. Returns one row per piece of a document: doc_id, start (ids of the document
    before it), length, ids_crc32 (of its ids as little-endian 32-bit integers), doc_tokens,
    sequence_id, offset (in the sequence, without gaps) and, unless `with_ids` is false, ids.

    Null, empty and blank texts consist of the end id. Repeated rows are packed each time, a
    null id stays null, and other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join(f"{n} bigint" for n in names) + ", last boolean" + ", ids array<int>" * with_ids
    pieces = materialize(source.mapInArrow(lambda b: _packed(b, tokenizer, length, end_id, with_ids), schema), "packed")
    names += ["ids"] * with_ids
    open_windows = pieces.where("last").groupBy("sequence_id").agg(F.sum("length").alias("filled"))
    tasks = F.shiftright("sequence_id", 32)
    merged = (
        open_windows.groupBy(F.floor(tasks / MERGED_TASKS).alias("tasks"))
        .applyInPandas(lambda w: _merged(w, length), "sequence_id bigint, into bigint, shift bigint")
    )
    moved = pieces.where("last").join(merged, "sequence_id").withColumns(
        {"sequence_id": F.col("into"), "offset": F.col("offset") + F.col("shift")}
    )
    return pieces.where("NOT last").select(names).union(moved.select(names))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table packed into sequences of at most 2048 ids, without the ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer, with_ids=False)
