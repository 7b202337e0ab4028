"""Removing passages that earlier documents already have, wherever they begin and end.

A passage is repeated when each of its words lies in a run of LEAST_WORDS words that an earlier
document has too, so copies are found to the word. Runs are compared by their words without
regard to the case of A-Z. Each run names an anchor, the shorter run inside it whose digest is
smallest: equal runs have equal anchors, and only runs whose anchor several documents have are
compared in full. The document with the smallest id keeps a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oeekit.llm.text_hash import _powers, mix64, text_buffer, word_blocks
from oeekit.plans.scratch import materialize
from oeekit.sources.tables import read_table

#: Words of a repeated passage from which it is removed: more than 50.
LEAST_WORDS = 51

_NO_ID = (1 << 63) - 1
_STRIDE = 1 << 20


def _whole_rows(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, words of each row, and hashes, starts and ends of the words, counted in bytes
    from the first row's start. A long row comes in one piece."""
    for first_row, group in groupby(word_blocks(column, fold_case=True), lambda words: words.first_row):
        parts, counts, done = [], 0, 0
        for words in group:
            parts.append((words.hashes, words.starts + done, words.ends + done))
            counts, done = counts + words.counts, done + len(words.data)
        yield first_row, counts, *(np.concatenate(p) if len(p) > 1 else p[0] for p in zip(*parts))


def _digests(hashes: np.ndarray, width: int) -> np.ndarray:
    """Digest of each run of width words."""
    power, inverse = _powers(1 << max(21, (_STRIDE + width).bit_length()))
    parts = [hashes[:0]]
    for at in range(0, len(hashes) - width + 1, _STRIDE):
        part = hashes[at : at + _STRIDE + width - 1]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * power[: len(part)])])
        parts.append(mix64((total[width:] - total[:-width]) * inverse[: len(total) - width]))
    return np.concatenate(parts)


def _inside(counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of each run of width words that lies in one row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    at = np.flatnonzero(np.arange(len(rows)) + width <= np.cumsum(counts)[rows])
    return rows[at], at


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Anchor of each run of width words: the smallest digest of the runs a third as long in it."""
    short = max(1, width // 3)
    least, span, wanted = _digests(hashes, short), 1, width - short + 1
    while 2 * span <= wanted:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    return np.minimum(least[: len(least) - wanted + span], least[wanted - span :])


def _anchored(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(doc, text) to (doc, anchor)."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first_row, counts, hashes, _, _ in _whole_rows(batch.column(1)):
            rows, at = _inside(counts, width)
            if not len(at):
                continue
            anchors = _anchors(hashes, width)[at]
            new = np.ones(len(at), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (anchors[1:] != anchors[:-1])
            columns = [pa.array(ids[first_row + rows[new]]), pa.array(anchors[new].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "anchor"])


def _compared_runs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(doc, text, anchors that several documents have) to (doc, digest) of the runs with such an
    anchor, each digest once for a row."""
    for batch in batches:
        ids, shared = batch.column(0).to_numpy(), np.unique(batch.column(2).flatten().to_numpy().view(np.uint64))
        for first_row, counts, hashes, _, _ in _whole_rows(batch.column(1)):
            rows, at = _inside(counts, width)
            if not len(at):
                continue
            anchors = _anchors(hashes, width)[at]
            asked = shared[np.minimum(np.searchsorted(shared, anchors), len(shared) - 1)] == anchors
            rows, digests = rows[asked], _digests(hashes, width)[at[asked]]
            order = np.lexsort((digests, rows))
            rows, digests = rows[order], digests[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (digests[1:] != digests[:-1])
            columns = [pa.array(ids[first_row + rows[new]]), pa.array(digests[new].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "digest"])


def _further_up(rows: np.ndarray, at: np.ndarray, digests: np.ndarray, width: int) -> np.ndarray:
    """Which runs their own row has further up, where the first such run doesn't overlap them."""
    order = np.argsort(digests, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = (digests[order[1:]] != digests[order[:-1]]) | (rows[order[1:]] != rows[order[:-1]])
    first = at[order[np.flatnonzero(new)[np.cumsum(new) - 1]]]
    again = np.zeros(len(order), bool)
    again[order] = at[order] >= first + width
    return again


def _trimmed(batches: Iterator[pa.RecordBatch], text_at: int, width: int) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, digests of runs that earlier documents have, by kept_spans and
    words_removed, and cuts the repeated passages out of column text_at."""
    for batch in batches:
        texts, repeated = batch.column(text_at), batch.column(batch.num_columns - 1)
        data, at = text_buffer(texts)
        cuts: dict[int, list[tuple[int, int, int]]] = {}
        listed = repeated.is_valid().to_numpy(zero_copy_only=False)
        for first_row, counts, hashes, starts, ends in _whole_rows(texts):
            rows, runs = _inside(counts, width)
            if not len(runs):
                continue
            digests = _digests(hashes, width)[runs]
            again = _further_up(rows, runs, digests, width)
            for row, lo, hi in zip(*(x.tolist() for x in _runs(rows))):
                if listed[first_row + row]:
                    again[lo:hi] |= np.isin(digests[lo:hi], _list(repeated, first_row + row))
            if not again.any():
                continue
            depth = np.zeros(len(hashes) + 1, np.int64)
            depth[runs[again]] += 1
            depth[runs[again] + width] -= 1
            covered = np.cumsum(depth[:-1]) > 0
            owner = np.repeat(np.arange(len(counts)), counts)
            for piece, a, b in zip(*(x.tolist() for x in _runs(np.where(covered, owner, -1)))):
                if piece >= 0:
                    begin = int(at[first_row])
                    cuts.setdefault(first_row + piece, []).append((begin + int(starts[a]), begin + int(ends[b - 1]), b - a))
        values, spans, removed = texts.to_pylist(), [], np.zeros(len(texts), np.int64)
        for row, text in enumerate(values):
            edges = [int(at[row])]
            for begin, end, n in cuts.get(row, ()):
                edges += [begin, end]
                removed[row] += n
            edges.append(int(at[row + 1]))
            parts = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if a < b]
            if row in cuts:
                pieces = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in parts]
                values[row] = "".join(pieces)
                lead = [len(data[at[row] : a].tobytes().decode("utf-8", "replace")) for a, _ in parts]
                spans.append([{"start": a, "end": a + len(p)} for a, p in zip(lead, pieces)])
            else:
                spans.append([{"start": 0, "end": len(text)}] if text else [])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [*batch.columns[:-1], pa.array(spans, kind), pa.array(removed)]
        columns[text_at] = pa.array(values, texts.type)
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "kept_spans", "words_removed"])


def _runs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value, start and end of each run of equal values."""
    at = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]])) if len(rows) else rows
    return rows[at], at, np.append(at[1:], len(rows))[: len(at)]


def _list(lists: pa.Array, row: int) -> np.ndarray:
    value = lists[row]
    return value.values.to_numpy().view(np.uint64) if value.is_valid else np.zeros(0, np.uint64)


def _shared(found: DataFrame, column: str) -> DataFrame:
    """Values that several documents have, each with the first of these."""
    return found.groupBy(column).agg(F.min("doc").alias("first"), F.max("doc").alias("final")).where("first < final").drop("final")


def _ranked(docs: DataFrame, id_col: str) -> DataFrame:
    """Each row with its document's rank: row, doc. Rows without an id are stored with a number,
    so that each keeps its rank whenever it is read, and take the highest ranks."""
    doc = F.col(id_col).cast("bigint")
    rows = docs.select(F.struct("*").alias("row"), doc.alias("doc"))
    numbered = docs.where(doc.isNull()).select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"))
    unnamed = materialize(numbered, "rows-without-id")
    count = unnamed.count()
    if not count:
        return rows
    task = F.shiftright("number", 33)
    sizes = unnamed.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("task")) - F.col("n")
    starts = sizes.select("task", (before + (_NO_ID - count + 1)).alias("start"))
    last = unnamed.withColumn("task", task).join(F.broadcast(starts), "task")
    within = F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.where("doc IS NOT NULL").union(last.select("row", (F.col("start") + within).alias("doc")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove from each text the passages of `least_words` words or more that a document with a
    smaller id, or the text itself further up, already has.

    Returns every row and column with the remaining text, kept_spans (its pieces' start and end
    in characters of the original text) and words_removed; columns of these names are replaced.
    A text that is repeated as a whole becomes empty. Null texts stay null. Rows that share an id
    count as one document; rows without an id are documents of their own, which rank last.
    """
    kept = docs.drop("kept_spans", "words_removed")
    ranked = _ranked(kept, id_col)
    texts = ranked.select("doc", F.col("row")[text_col].alias("text"))
    anchors = materialize(texts.mapInArrow(lambda b: _anchored(b, least_words), "doc bigint, anchor bigint"), "passage-anchors")
    common = anchors.join(_shared(anchors, "anchor"), "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))
    digests = materialize(
        texts.join(common, "doc").select("doc", "text", "anchors")
        .mapInArrow(lambda b: _compared_runs(b, least_words), "doc bigint, digest bigint"),
        "passage-runs",
    )
    later = digests.join(_shared(digests, "digest"), "digest").where("doc > first")
    repeated = later.groupBy("doc").agg(F.collect_set("digest").alias("repeated"))
    held = ranked.join(repeated, "doc", "left")
    ready = held.select(*(F.col("row")[c].alias(c) for c in kept.columns), F.col("repeated").alias("_repeated"))
    schema = kept.withColumns(
        {"kept_spans": F.lit(None).cast("array<struct<start: bigint, end: bigint>>"), "words_removed": F.lit(0).cast("bigint")}
    ).schema
    at = kept.columns.index(text_col)
    return ready.mapInArrow(lambda b: _trimmed(b, at, least_words), schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents have."""
    return remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
