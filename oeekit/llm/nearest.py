"""Approximate nearest neighbours by inner product, over a pruned graph in each shard.

Vectors are grouped into cells of close ones and each cell into shards of bounded size. In each
shard greedy searches propose a vector's neighbours and relaxed distance pruning keeps those that
lie in different directions (as in DiskANN's Vamana graph). Queries walk the graphs of the
closest cells' shards with a beam, in blocks, and the best of them are ranked by the exact product
of the original vectors. One more coordinate gives all vectors the same length, which makes the
nearest the one with the largest product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oeekit.llm.near_vectors import spherical_kmeans
from oeekit.llm.vectors import matrix, unit_rows, usable
from oeekit.plans.scratch import materialize
from oeekit.sources.tables import read_table

#: Most vectors of a shard, neighbours of a vector, beam of a search, queries that go together.
SHARD, DEGREE, BEAM, QUERIES = 16_384, 32, 128, 4_096
#: Vectors that the cells are fitted to at most, most cells, cells that a query searches.
SAMPLE, CELLS, PROBES = 20_000, 2_048, 8
_STEP, _TOGETHER = 4, 256


def beam_search(graph: np.ndarray, start: np.ndarray, width: int, measure) -> tuple[np.ndarray, np.ndarray]:
    """The nearest vectors that walks over `graph` find, nearest first: positions and distances.

    measure(rows) gives the distances of each walk's vectors, one row a walk; `start` has a row
    for each walk. Positions of -1 fill up walks that find fewer than `width`.
    """
    walks = np.arange(len(start))[:, None]
    seen = np.zeros((len(start), len(graph)), bool)
    seen[walks, start] = True
    found, far, done = start, measure(start), np.zeros(start.shape, bool)
    while True:
        open_far = np.where(done, np.inf, far)
        pick = np.argpartition(open_far, min(_STEP, open_far.shape[1]) - 1, 1)[:, :_STEP]
        usable_pick = np.isfinite(open_far[walks, pick])
        if not usable_pick.any():
            break
        done[walks, pick] = True
        near = np.where(usable_pick[:, :, None], graph[found[walks, pick]], -1).reshape(len(start), -1)
        near.sort(1)
        fresh = (near >= 0) & ~seen[walks, near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[np.nonzero(fresh)[0], near[fresh]] = True
        most = int(fresh.sum(1).max())
        order = np.argsort(~fresh, 1, kind="stable")[:, :most]
        near, fresh = near[walks, order], fresh[walks, order]
        new_far = np.where(fresh, measure(np.maximum(near, 0)), np.inf)
        found = np.concatenate([found, np.where(fresh, near, -1)], 1)
        far, done = np.concatenate([far, new_far], 1), np.concatenate([done, ~fresh], 1)
        if found.shape[1] > width:
            best = np.argpartition(far, width - 1, 1)[:, :width]
            found, far, done = found[walks, best], far[walks, best], done[walks, best]
    order = np.argsort(far, 1, kind="stable")
    return found[walks, order], far[walks, order]


def _pruned(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, relax: float) -> np.ndarray:
    """Up to DEGREE of each node's candidates: the nearest first, none that is much closer to one
    kept before than to the node. -1 marks no candidate."""
    rows = np.arange(len(nodes))
    near = np.sort(near, 1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == nodes[:, None]] = -1
    candidates = vectors[near]
    between = 2 - 2 * (candidates @ candidates.transpose(0, 2, 1))
    own = np.where(near >= 0, 2 - 2 * (candidates @ vectors[nodes][:, :, None])[:, :, 0], np.inf)
    left, kept = own.copy(), np.full((len(nodes), DEGREE), -1)
    for i in range(DEGREE):
        pick = left.argmin(1)
        ok = np.isfinite(left[rows, pick])
        if not ok.any():
            break
        kept[ok, i] = near[rows, pick][ok]
        left[relax * between[rows, pick] <= own] = np.inf
        left[rows, pick] = np.inf
    return kept


def build_graph(vectors: np.ndarray, seed: int = 1) -> np.ndarray:
    """Neighbours of each unit vector, (vectors, 2 * DEGREE) positions or -1. Distances are only
    computed to vectors that a search visits."""
    n, rng = len(vectors), np.random.default_rng(seed)
    graph = rng.integers(0, n, (n, DEGREE))
    for relax in (1.0, 1.44):  # of squared distances
        new = np.empty((n, DEGREE), np.int64)
        for at in range(0, n, _TOGETHER):
            nodes = np.arange(at, min(n, at + _TOGETHER))
            starts = np.broadcast_to(rng.integers(0, n, 4), (len(nodes), 4)).copy()
            starts.sort(1)
            own = vectors[nodes][:, :, None]
            found, _ = beam_search(graph, starts, 2 * DEGREE, lambda rows: 2 - 2 * (vectors[rows] @ own)[:, :, 0])
            new[nodes] = _pruned(vectors, nodes, np.concatenate([found, graph[nodes]], 1), relax)
        node, to = np.repeat(np.arange(n), DEGREE), new.ravel()
        node, to = node[to >= 0], to[to >= 0]
        far = np.concatenate([np.zeros(0, vectors.dtype), *(
            2 - 2 * (vectors[node[i : i + 65_536]] * vectors[to[i : i + 65_536]]).sum(1) for i in range(0, len(node), 65_536)
        )])
        order = np.lexsort((far, to))
        node, to = node[order], to[order]
        place = np.arange(len(to)) - np.searchsorted(to, to)
        back = np.full((n, DEGREE), -1)  # the nearest of those that chose a vector
        back[to[place < DEGREE], place[place < DEGREE]] = node[place < DEGREE]
        graph = np.concatenate([new, back], 1)
    return graph


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more coordinate that gives all of them the length 1."""
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))]).astype(np.float32)


def _placed(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, longest: float) -> Iterator[pa.RecordBatch]:
    """(id, vector) to (cell, id, vector), the cell being that of the nearest centroid."""
    for batch in batches:
        cell = (_levelled(matrix(batch["vector"]), longest) @ centroids.T).argmax(1)
        yield pa.RecordBatch.from_arrays([pa.array(cell), *batch.columns], ["cell", "id", "vector"])


def _asking(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, probes: int) -> Iterator[pa.RecordBatch]:
    """(id, vector) to (cell, id, vector) for the `probes` cells whose centroids have the largest product."""
    for batch in batches:
        vectors = unit_rows(matrix(batch["vector"]))
        near = np.argsort(-(vectors @ centroids[:, : vectors.shape[1]].T), 1, kind="stable")[:, :probes]
        taken = batch.take(pa.array(np.repeat(np.arange(len(near)), near.shape[1])))
        yield pa.RecordBatch.from_arrays([pa.array(near.ravel()), *taken.columns], ["cell", "id", "vector"])


def _indexed(table: pa.Table, longest: float) -> pa.Table:
    """A shard's rows (cell, part, id, vector) as one row: cell, part, nodes, vectors, graph."""
    vectors = matrix(table["vector"].combine_chunks())
    graph = build_graph(_levelled(vectors, longest)).astype(np.int32)
    row = {"cell": table["cell"][:1].to_pylist(), "part": table["part"][:1].to_pylist(), "nodes": [table["id"].to_numpy().tobytes()]}
    return pa.table(row | {"vectors": [vectors.tobytes()], "graph": [graph.tobytes()]})


def _searched(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Rows of a shard with a block of queries to (query_id, node, score)."""
    for batch in batches:
        for row in range(batch.num_rows):
            nodes, ids = (np.frombuffer(batch[c][row].as_py(), np.int64) for c in ("nodes", "query_ids"))
            vectors = np.frombuffer(batch["vectors"][row].as_py()).reshape(len(nodes), -1)
            queries = np.frombuffer(batch["queries"][row].as_py()).reshape(len(ids), -1)
            graph = np.frombuffer(batch["graph"][row].as_py(), np.int32).reshape(len(nodes), -1)
            short = (vectors / max(np.abs(vectors).max(), 1e-300)).astype(np.float32)
            starts = np.unique(np.linspace(0, len(nodes) - 1, 8).astype(np.int64))
            for at in range(0, len(ids), _TOGETHER):
                asked = queries[at : at + _TOGETHER]
                unit = (asked / np.abs(asked).max(1, keepdims=True)).astype(np.float32)[:, :, None]
                start = np.broadcast_to(starts, (len(asked), len(starts)))
                found, _ = beam_search(graph, start, BEAM, lambda rows: -(short[rows] @ unit)[:, :, 0])
                exact = np.where(found >= 0, (vectors[found] @ asked[:, :, None])[:, :, 0], -np.inf)
                order = np.argsort(-exact, 1, kind="stable")[:, :count]
                score, best = np.take_along_axis(exact, order, 1), np.take_along_axis(found, order, 1)
                real = best >= 0
                query = np.broadcast_to(ids[at : at + len(asked), None], best.shape)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[real]), pa.array(nodes[best[real]]), pa.array(score[real])], ["query_id", "node", "score"]
                )


def _together(table: pa.Table) -> pa.Table:
    ids, vectors = table["id"].to_numpy(), matrix(table["vector"].combine_chunks())
    row = {"cell": table["cell"][:1].to_pylist(), "block": table["part"][:1].to_pylist()}
    return pa.table(row | {"query_ids": [ids.tobytes()], "queries": [vectors.tobytes()]})


def _dealt(placed: DataFrame, size: int) -> DataFrame:
    """Each cell dealt out to parts of about `size` rows."""
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"))
    return placed.join(parts, "cell").select("cell", F.expr("pmod(xxhash64(id), parts)").alias("part"), "id", "vector")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, probes: int | None = PROBES) -> DataFrame:
    """The `count` rows of `vectors` with the largest inner product for each row of `queries`.

    Both have vec_id and embedding, all of one length. A query's own id is no neighbour of it.
    Returns query_id, rank (from 1), vec_id and score, ties going to the smaller vec_id.
    A query searches the shards of the `probes` cells closest to it, so that its cost doesn't grow
    with the number of cells; None searches all shards, which vectors without any grouping need
    once there are more cells than that.

    Null ids, and vectors that are null, zero or have null or non-finite components, take no
    part. Equal vectors are one place of the graph, so that ties are complete; rows that repeat
    an id and its vector count once. Other columns are ignored.
    """
    pick = lambda df: df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & usable("vector")
    )
    rows, asked = pick(vectors).distinct(), pick(queries).distinct()
    nodes = materialize(rows.groupBy("vector").agg(F.min("vec_id").alias("node")), "distinct-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size, longest = nodes.select(F.count(F.lit(1)), F.sqrt(F.max(square)) * (1 + 1e-9)).first()
    chosen = nodes.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    sample = _levelled(matrix(chosen), longest) if size else np.ones((1, 1), np.float32)
    centroids = spherical_kmeans(sample, min(len(sample), CELLS, -(-2 * size // SHARD) or 1))
    kind = dict(nodes.dtypes)["vector"]
    placed = nodes.select(F.col("node").alias("id"), "vector").mapInArrow(
        lambda b: _placed(b, centroids, longest), f"cell bigint, id bigint, vector {kind}"
    )
    index = materialize(
        _dealt(materialize(placed, "vector-cells"), SHARD).groupBy("cell", "part").applyInArrow(
            lambda t: _indexed(t, longest), "cell bigint, part bigint, nodes binary, vectors binary, graph binary"
        ),
        "vector-graphs",
    )
    asking = asked.select(F.col("vec_id").alias("id"), "vector").mapInArrow(
        lambda b: _asking(b, centroids, probes or len(centroids)), f"cell bigint, id bigint, vector {dict(asked.dtypes)['vector']}"
    )
    packed = (
        _dealt(materialize(asking, "vector-queries"), QUERIES)
        .groupBy("cell", "part")
        .applyInArrow(_together, "cell bigint, block bigint, query_ids binary, queries binary")
    )
    met = index.join(packed, "cell").repartition("cell", "part", "block")
    found = met.mapInArrow(lambda b: _searched(b, count + 1), "query_id bigint, node bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    nodes_found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
    sharing = _first_ids(rows.join(nodes, "vector"), count + 1)
    pairs = nodes_found.join(sharing, "node").where("vec_id <> query_id")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _first_ids(rows: DataFrame, count: int) -> DataFrame:
    """The `count` smallest ids of each node; more of one vector can't be among the nearest."""
    spread = Window.partitionBy("node", F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id")
    few = rows.select("node", "vec_id").withColumn("n", F.row_number().over(spread)).where(F.col("n") <= count)
    whole = Window.partitionBy("node").orderBy("vec_id")
    return few.withColumn("n", F.row_number().over(whole)).where(F.col("n") <= count).select("node", "vec_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
