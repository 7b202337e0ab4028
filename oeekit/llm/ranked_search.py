"""Ranked lexical search: the best documents for each item of a query table.

The terms of all items are dealt to a few owners, rare terms first. Bundles of items travel from
owner to owner: at each stage a bundle meets that owner's postings, block of documents by block,
and adds their integer contributions to the scores that it carries. Scores are kept only for
documents that had a term so far, so they stay few until the last owner, which has the frequent
terms and picks the best documents of its block right away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oeekit.llm.byte_spans import translated, word_runs
from oeekit.llm.hash_filter import hash_filter, passes
from oeekit.plans.scratch import materialize
from oeekit.sources.tables import read_table

#: Items of a bundle, documents of a block, bytes of text whose terms are counted together.
BUNDLE, BLOCK, COUNTED_BYTES = 256, 4096, 8 << 20
#: An owner's terms are in less than this share of all documents; the last owner has all others.
OWNERS = (0.001, 0.02, float("inf"))
#: The filter of the items' terms has 2**24 bits, which is 2 MB.
FILTER_BITS = 24

#: Digits, a-z and bytes beyond ASCII stay, A-Z become lower case, all else separates terms.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = ord(" ")

_SEGMENT = "segment bigint, term bigint, places array<bigint>, times array<bigint>"


def _summed(terms: np.ndarray, places: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry for each term and place, in this order, with the sum of its times."""
    order = np.lexsort((places, terms))
    terms, places, times = terms[order], places[order], times[order]
    new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (places[1:] != places[:-1])])[: len(terms)])
    return terms[new], places[new], np.add.reduceat(times, new) if len(new) else times


def _segments(batches: Iterator[pa.RecordBatch], size: int, wanted: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """(id, text) to an index of each `size` rows. Terms are 64-bit hashes; with a filter, only
    those that it has. A term's row has the places of the texts with it and how often each has
    it; the row without a term has the ids, in order, and each text's number of terms."""
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            texts = batch.slice(at, size)
            order = pc.array_sort_indices(texts["id"]).to_numpy()
            place, sizes = np.argsort(order), np.zeros(len(order), np.int64)
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for run in word_runs(translated(texts["text"], _FOLDED), COUNTED_BYTES):
                sizes += np.bincount(place[run.rows], minlength=len(order))
                kept = passes(wanted.value, run.hashes) if wanted else slice(None)
                terms, rows = run.hashes[kept], run.rows[kept]
                found.append(_summed(terms, place[rows], np.ones(len(terms), np.int64)))
            terms, places, times = _summed(*map(np.concatenate, zip(*found)))
            first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])[: len(terms)])
            cuts = pa.array([0, *(np.append(first, len(terms)) + len(order))], pa.int32())
            lists = lambda own, values: pa.ListArray.from_arrays(cuts, pa.concat_arrays([own, pa.array(values)]))
            columns = {
                "segment": pa.array(np.full(len(first) + 1, segment)),
                "term": pa.array([None, *terms[first].view(np.int64).tolist()], pa.int64()),
                "places": lists(texts["id"].take(pa.array(order)), places),
                "times": lists(pa.array(sizes), times),
            }
            yield pa.RecordBatch.from_pydict(columns)
            segment += 1


def _indexed(texts: DataFrame, id_col: str, text_col: str, size: int, wanted: Broadcast | None = None) -> DataFrame:
    source = texts.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return materialize(source.mapInArrow(lambda b: _segments(b, size, wanted), _SEGMENT), "term-index")


def _added(bundle: pa.Table, postings: pa.Table, documents: int, terms: int) -> np.ndarray:
    """What a bundle's items (rows) score for the texts of a block (columns) after these postings."""
    own = lambda name: bundle[name].combine_chunks().flatten().to_numpy()
    sizes, asked, items, gains = own("sizes"), own("terms"), own("items"), own("gains")
    damping = 8 * (25 + 75 * sizes * documents // max(terms, 1))
    scores = np.zeros((len(bundle["item_ids"][0]), len(sizes)), np.int64)
    scores.ravel()[own("cells")] = own("scores")
    lists = [postings[c].combine_chunks() for c in ("places", "times")]
    places, times = (x.flatten().to_numpy() for x in lists)
    share = 1_000_000_000 * times // (1000 * times + damping[places])
    stops = np.cumsum(lists[0].value_lengths().to_numpy(zero_copy_only=False)).tolist()
    term = postings["term"].to_numpy()
    at = 0
    for lo, hi, stop in zip(np.searchsorted(asked, term), np.searchsorted(asked, term, "right"), stops):
        scores[items[lo:hi, None], places[None, at:stop]] += gains[lo:hi, None] * share[None, at:stop]
        at = stop
    return scores


def _carried(bundle: pa.Table, scores: np.ndarray) -> pa.Table:
    """The bundle with its scores above 0, ready for the next owner."""
    cells = np.flatnonzero(scores)
    for name, values in (("cells", cells), ("scores", scores.ravel()[cells])):
        column = pa.ListArray.from_arrays(pa.array([0, len(cells)], pa.int32()), pa.array(values))
        bundle = bundle.set_column(bundle.schema.get_field_index(name), name, column)
    return bundle


def _best(bundle: pa.Table, scores: np.ndarray, count: int) -> pa.Table:
    """The `count` best texts of the block for each item: bundle, item, item_id, doc_id, score."""
    order = np.argsort(-scores, 1, kind="stable")[:, :count]
    item = np.repeat(np.arange(len(scores)), order.shape[1])
    place = order.ravel()
    score = scores[item, place]
    item, place, score = item[score > 0], place[score > 0], score[score > 0]
    ids = lambda name, at: bundle[name].combine_chunks().flatten().take(pa.array(at))
    bundles = pa.array(np.full(len(item), bundle["bundle"][0].as_py()))
    columns = [bundles, pa.array(item), ids("item_ids", item), ids("doc_ids", place), pa.array(score)]
    return pa.Table.from_arrays(columns, ["bundle", "item", "item_id", "doc_id", "score"])


def ranked_search(
    items: DataFrame, docs: DataFrame, count: int = 10, item_id: str = "item_id", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The `count` documents that score highest for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower case. With N
    documents that have terms, L terms in all of them, n in one document and df documents with a
    term, the term weighs w = floor(1000 * ln((2N + 2) / (2df + 1))), and each time that an item has it
    adds w * (10**9 * tf div (1000 * tf + 8 * m)), m = 25 + 75 * n * N div L. Documents with a score
    of 0 aren't returned, and equal scores go to the smaller doc_id.

    Null and empty texts have no terms. Every row is a document or an item of its own, also where
    ids repeat or are null; null ids come last among equal scores. Other columns are ignored.
    """
    asked = _indexed(items, item_id, text_col, BUNDLE).withColumnRenamed("segment", "bundle")
    terms = asked.where("term IS NOT NULL")
    index = _indexed(docs, id_col, text_col, BLOCK, hash_filter(terms.select(F.col("term").alias("hash")), FILTER_BITS))
    texts, postings = index.where("term IS NULL"), index.where("term IS NOT NULL").withColumnRenamed("segment", "block")
    documents, length = texts.select(
        F.coalesce(F.sum(F.expr("size(filter(times, n -> n > 0))")), F.lit(0)),
        F.coalesce(F.sum(F.expr("aggregate(times, 0L, (a, n) -> a + n)")), F.lit(0)),
    ).first()

    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    owner = sum(F.when(F.col("df") >= share * documents, 1).otherwise(0) for share in OWNERS[:-1])
    held = postings.groupBy("term").agg(F.sum(F.size("places")).alias("df")).select("term", weight.alias("weight"), owner.alias("owner"))
    weighed = materialize(terms.join(held, "term"), "asked-terms")
    gains = weighed.select("bundle", "term", "weight", F.explode(F.arrays_zip("places", "times")).alias("x")).groupBy("bundle").agg(
        F.sort_array(F.collect_list(F.struct("term", F.col("x.places").alias("item"), (F.col("weight") * F.col("x.times")).alias("gain")))).alias("asks")
    )
    none = F.array().cast("array<bigint>")
    bundles = gains.join(asked.where("term IS NULL").select("bundle", F.col("places").alias("item_ids")), "bundle").select(
        "bundle", "item_ids", F.col("asks.term").alias("terms"), F.col("asks.item").alias("items"), F.col("asks.gain").alias("gains")
    )
    routes = weighed.select("term", "bundle", "owner")
    blocks = texts.select(F.col("segment").alias("block"), F.col("places").alias("doc_ids"), F.col("times").alias("sizes"))
    pairs = postings.select("term", "block").join(routes, "term").select("bundle", "block").distinct()
    start = pairs.join(bundles, "bundle").join(blocks, "block").withColumns({"cells": none, "scores": none})
    travelling = materialize(start, "item-bundles")
    key = ["bundle", "block"]
    for stage in range(len(OWNERS)):
        last = stage == len(OWNERS) - 1
        met = postings.join(routes.where(F.col("owner") == stage), "term").select(*key, "term", "places", "times")
        if last:
            schema = "bundle bigint, item bigint, item_id bigint, doc_id bigint, score bigint"
            step = lambda bundle, found: _best(bundle, _added(bundle, found, documents, length), count)
        else:
            schema = travelling.schema
            step = lambda bundle, found: _carried(bundle, _added(bundle, found, documents, length))
        travelling = travelling.groupBy(key).cogroup(met.groupBy(key)).applyInArrow(step, schema)
    order = Window.partitionBy("bundle", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = travelling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that score highest for each benchmark item."""
    return ranked_search(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
