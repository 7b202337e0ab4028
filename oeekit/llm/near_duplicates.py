"""Near-duplicate documents by SuperMinHash signatures, confirmed on whole shingle sets.

Each distinct set of word shingles gets a SuperMinHash signature (Ertl 2017): an element's
values come from one random permutation of the signature's places, so later values are larger
and a set is finished as soon as none of its places can fall further. Bands of the signature
propose sets to compare, and sets that bands connect, directly or not, form a group. Within a
group whole sets are compared in blocks inside the tasks, which return links, not pairs. In a
group of several blocks, the set that shares most bands is compared with all others first;
those linked to it need no further comparison among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeekit.llm.components import connected_components
from oeekit.llm.text_hash import mix64, row_words, shingle_set
from oeekit.plans.scratch import materialize
from oeekit.sources.tables import read_table

#: Places of a signature and bands they form: two sets that share 75 % of their shingles meet
#: in no band with a probability of (1 - 0.75 ** 4) ** 32, about 5 in a million.
PLACES, BANDS = 128, 32
#: Shingles that are worked on at once.
CHUNK = 1 << 16
#: Shingles in a block of sets that one step compares.
BLOCK = 1 << 18

_STEP = 0x9E3779B97F4A7C15


def superminhash(elements: np.ndarray, sets: np.ndarray, count: int, places: int = PLACES) -> np.ndarray:
    """Signatures of `count` sets as (count, places) integers; `sets` names each element's set.

    The value of a place is the step that filled it in the upper bits and a random fraction
    below. A set that has no element keeps the largest value everywhere.
    """
    signature = np.full(count * places, np.iinfo(np.int64).max)
    order = np.broadcast_to(np.arange(places, dtype=np.uint8), (len(elements), places)).copy()
    rows = np.arange(len(elements))
    for step in range(places):
        random = mix64(elements + np.uint64((_STEP * (step + 1)) & ((1 << 64) - 1)))
        pick = step + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(places - step) >> np.uint64(32)).astype(np.int64)
        place = order[rows, pick]
        order[rows, pick] = order[rows, step]
        np.minimum.at(signature, sets * places + place, (random >> np.uint64(32)).astype(np.int64) + (step << 32))
        open_sets = signature.reshape(count, places).max(1) >= (step + 1) << 32
        keep = open_sets[sets]
        if not keep.any():
            break
        if not keep.all():
            elements, sets, rows = elements[keep], sets[keep], rows[keep]
    return signature.reshape(count, places)


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = signature.astype(np.uint64).reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(parts.shape[2]):
        keys = mix64(keys * np.uint64(_STEP) + parts[:, :, i])
    return keys.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_key, text) to (doc_id, text_key, n_shingles, set_key, bands)."""
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        keys = np.zeros(batch.num_rows, np.uint64)
        bands = np.zeros((batch.num_rows, BANDS), np.int64)
        waiting: list[tuple[int, np.ndarray]] = []

        def sign() -> None:
            rows = [row for row, _ in waiting]
            lengths = [len(s) for _, s in waiting]
            best = np.full((len(rows), PLACES), np.iinfo(np.int64).max)
            elements, sets = np.concatenate([s for _, s in waiting]), np.repeat(np.arange(len(rows)), lengths)
            for at in range(0, len(elements), CHUNK):  # a signature of a union is the smaller value of each place
                part = slice(at, at + CHUNK)
                lo, hi = sets[part][0], sets[part][-1] + 1
                np.minimum(best[lo:hi], superminhash(elements[part], sets[part] - lo, hi - lo), out=best[lo:hi])
            bands[rows] = band_keys(best)
            waiting.clear()

        held = 0
        for row, words in row_words(batch.column(2), fold_case=True):
            shingles = shingle_set(words, width)
            if len(shingles):
                sizes[row] = len(shingles)
                keys[row] = mix64(mix64(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0]
                waiting.append((row, shingles))
                held += len(shingles)
                if held >= CHUNK:
                    sign()
                    held = 0
        if waiting:
            sign()
        lists = pa.ListArray.from_arrays(np.arange(0, len(sizes) * BANDS + 1, BANDS, dtype=np.int32), bands.ravel())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes), pa.array(keys.view(np.int64)), lists],
            ["doc_id", "text_key", "n_shingles", "set_key", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(family, weight, set_key, text) to (family, weight, set_key, shingles)."""
    for batch in batches:
        found = {row: shingle_set(words, width) for row, words in row_words(batch.column(3), fold_case=True)}
        none = np.zeros(0, np.uint64)
        values = [found.get(row, none) for row in range(batch.num_rows)]
        ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate([none, *values]).view(np.int64))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists], ["family", "weight", "set_key", "shingles"])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Group the documents that links of similar texts connect.

    Words are separated by white space and compared without regard to the case of A-Z; two
    documents are linked when their sets of `width`-word shingles share at least `percent`
    per cent of their union. Returns one row per input row: doc_id, n_shingles, component_id
    (the smallest id reachable by links, its own included) and kept (whether that is its own).

    Null, empty and blank texts have no shingles and are linked with nothing; a shorter text
    counts as a single shingle. Repeated rows are documents with equal sets. A null id has no
    component unless a linked document has an id. Other columns are ignored.
    """
    source = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    signed = materialize(
        source.mapInArrow(
            lambda batches: _signed(batches, width),
            "doc_id bigint, text_key bigint, n_shingles bigint, set_key bigint, bands array<bigint>",
        ),
        "signatures",
    )
    filled = signed.where("n_shingles > 0")
    groups = filled.groupBy("set_key").agg(F.min("doc_id").alias("least_id"), F.min("text_key").alias("text_key"))
    banded = filled.select("set_key", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.min("set_key").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialize(
        banded.join(shared, "band").groupBy("set_key", "b").agg(F.sum("n").alias("weight")), "band-groups"
    )
    grouped = connected_components(members.select(F.col("set_key").alias("a"), "b"))
    weights = members.groupBy("set_key").agg(F.sum("weight").alias("weight"))
    wanted = grouped.join(weights, grouped.node == weights.set_key).join(groups, "set_key")
    texts = source.select("text_key", "text").join(wanted, "text_key").select("component", "weight", "set_key", "text")
    sets = materialize(
        texts.mapInArrow(
            lambda batches: _sets(batches, width),
            "family bigint, weight bigint, set_key bigint, shingles array<bigint>",
        )
        .groupBy("set_key")
        .agg(*(F.first(c).alias(c) for c in ("family", "weight", "shingles"))),
        "shingle-sets",
    )
    linked = connected_components(_links(sets, percent))
    component = linked.join(groups, F.col("node") == F.col("set_key")).groupBy("component").agg(F.min("least_id").alias("first_id"))
    found = linked.join(component, "component").select(F.col("node").alias("set_key"), "first_id")
    firsts = groups.join(found, "set_key", "left").select("set_key", F.coalesce("first_id", "least_id").alias("first_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
    return signed.join(firsts, "set_key", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(False)).alias("kept")
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of each family."""
    sizes = sets.groupBy("family").agg(
        F.ceil(F.sum(F.size("shingles")) / BLOCK).alias("blocks"), F.max(F.struct("weight", "set_key")).alias("hub")
    )
    sized = sets.join(sizes.select("family", "blocks", F.col("hub.set_key").alias("hub")), "family")
    whole = sized.where("blocks = 1").select(
        "family", F.lit(0).alias("part"), F.lit(True).alias("asks"), F.lit(True).alias("answers"), "set_key", "shingles"
    )
    large = sized.where("blocks > 1")
    hubs = large.where("set_key = hub").select("hub", F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("shingles", "other"))
    near = 100 * F.col("common") >= percent * (F.size("shingles") + F.size("other") - F.col("common"))
    compared = materialize(
        large.join(hubs, "hub").withColumn("common", common).withColumn("near", near).drop("other", "common"), "large-groups"
    )
    rest = compared.where("NOT near")
    chunks = rest.groupBy("family").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK).alias("chunks"))
    pieces = compared.join(chunks, "family")
    block, chunk = F.expr("pmod(xxhash64(set_key), blocks)"), F.expr("pmod(xxhash64(set_key, 1), chunks)")
    asked = pieces.where("NOT near").select(
        "family", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), chunk.alias("chunk"), F.lit(True).alias("asks"), F.lit(False).alias("answers"), "set_key", "shingles", "chunks"
    )
    answered = pieces.select(
        "family", block.alias("block"), F.explode(F.expr("sequence(0, chunks - 1)")).alias("chunk"), F.lit(False).alias("asks"), F.lit(True).alias("answers"), "set_key", "shingles", "chunks"
    )
    parts = asked.union(answered).select(
        "family", (F.col("block") * F.col("chunks") + F.col("chunk") + 1).alias("part"), "asks", "answers", "set_key", "shingles"
    )
    found = (
        whole.union(parts)
        .repartition("family", "part")
        .sortWithinPartitions("family", "part")
        .mapInArrow(lambda batches: _compared(batches, percent), "a bigint, b bigint")
    )
    return found.union(compared.where("near").select("set_key", "hub"))


def _compared(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each (family, part) of rows sorted by these: for each set that asks, those
    that answer and are similar."""

    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        asks, answers = (np.flatnonzero(table[c].to_numpy()) for c in ("asks", "answers"))
        keys, lists = table["set_key"].to_numpy(), table["shingles"].combine_chunks()
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        size = np.diff(ends)
        owner = np.repeat(answers, size[answers])
        elements = np.concatenate([values[:0], *(values[ends[i] : ends[i + 1]] for i in answers)])
        order = np.argsort(elements, kind="stable")
        elements, owner = elements[order], owner[order]
        root = np.arange(len(keys))  # of the links found here; only links that join two roots go out
        a, b = [], []
        for i in asks:
            own = values[ends[i] : ends[i + 1]]
            lo, hi = np.searchsorted(elements, own, "left"), np.searchsorted(elements, own, "right")
            n = hi - lo
            at = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
            common = np.bincount(owner[at], minlength=len(keys))
            near = np.flatnonzero(100 * common >= percent * (size + size[i] - common))
            roots, first = np.unique(root[near[common[near] > 0]], return_index=True)
            new = near[common[near] > 0][first[roots != root[i]]]
            root[np.isin(root, roots)] = root[i]
            a.append(np.full(len(new), keys[i]))
            b.append(keys[new])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([keys[:0], *x])) for x in (a, b)], ["a", "b"])

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        families, parts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        cuts = np.flatnonzero((np.diff(families) != 0) | (np.diff(parts) != 0)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
            if held and (families[lo], parts[lo]) != last:
                yield links(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = (families[lo], parts[lo])
    if held:
        yield links(held)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
