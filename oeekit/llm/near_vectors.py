"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Equal vectors are one vector with a count. Each vector lives in the cell of its nearest centroid
and visits other cells close to it. Two vectors of cosine c lie sqrt(2 - 2c) apart at most, so
when they are linked across the border between two cells, their distances to the border add up to
no more than that, and one of them is at most half of it away. Hence it is enough that vectors visit
cells within half that distance: of two linked vectors, one at least comes to the other's cell, and
no link is lost at a border. Where both come, each counts the link in its own cell only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeekit.llm.components import connected_components
from oeekit.llm.vectors import matrix, unit_rows, usable
from oeekit.plans.scratch import materialize
from oeekit.sources.tables import read_table

#: Vectors that the centroids are fitted to at most, vectors a cell should have, most cells,
#: vectors of a block; one task compares two blocks of a cell.
SAMPLE, CELL, CELLS, BLOCK = 20_000, 2_000, 2_048, 8_192
_PRODUCT_ROWS = 256


def spherical_kmeans(vectors: np.ndarray, count: int, passes: int = 8, seed: int = 3) -> np.ndarray:
    """Unit centroids that raise the sum of each unit vector's cosine with its nearest one."""
    centroids = vectors[np.random.default_rng(seed).choice(len(vectors), count, replace=False)]
    for _ in range(passes):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(sizes > 1e-9, sums / np.maximum(sizes, 1e-9), centroids)
    return centroids


def _placed(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    """(label, node, n, vector) to a row for each cell: label, cell, home, visits, node, n, vector.

    The row in a vector's own cell, its home, lists all cells that it visits.
    """
    between = np.linalg.norm(centroids[:, None] - centroids, axis=2)
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            near = unit_rows(matrix(part.column(3))) @ centroids.T
            home = near.argmax(1)
            visits = near.max(1, keepdims=True) - near <= reach / 2 * between[home]
            row, cell = np.nonzero(visits)
            taken = part.take(pa.array(row))
            lists = pa.ListArray.from_arrays(np.cumsum([0, *visits.sum(1)]).astype(np.int32), cell)
            own = lists.take(pa.array(row, mask=cell != home[row]))
            columns = [taken.column(0), pa.array(cell), pa.array(home[row]), own, *taken.columns[1:]]
            yield pa.RecordBatch.from_arrays(columns, ["label", "cell", "home", "visits", "node", "n", "vector"])


def _block_pairs(placed: DataFrame) -> DataFrame:
    """Deals each cell out to parts: label, cell, part, asks, answers, home, visits, node, n, vector.

    A part compares one block of the cell's residents, which ask, with one block of all that are
    there, which answer. So a part's size is bounded however large the cell is.
    """
    lives = F.count_if(F.col("home") == F.col("cell"))
    sizes = placed.groupBy("label", "cell").agg(
        F.ceil(lives / BLOCK).alias("asking"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("answering")
    )
    held = placed.join(sizes.where("asking > 0"), ["label", "cell"]).withColumns(
        {"ask": F.expr("pmod(xxhash64(node), asking)"), "answer": F.expr("pmod(xxhash64(node, 1), answering)")}
    )
    asked = "IF(home = cell, transform(sequence(0, answering - 1), j -> ask * answering + j), array())"
    answered = "transform(sequence(0, asking - 1), i -> i * answering + answer)"
    dealt = held.withColumn("part", F.explode(F.expr(f"array_union({asked}, {answered})")))
    asks, answers = F.expr("home = cell AND part div answering = ask"), F.expr("part % answering = answer")
    return dealt.select(
        "label", "cell", "part", asks.alias("asks"), answers.alias("answers"), "home", "visits", "node", "n", "vector"
    )


def _compared(table: pa.Table, least: float) -> pa.Table:
    """Vectors that ask against those that answer: (a, a, links) and links that connect (a, b, null).

    A guest that answers gets the links with those that ask but don't visit its home.
    """
    asks, answers = (np.flatnonzero(table[c].to_numpy()) for c in ("asks", "answers"))
    nodes, counts, home = (table[c].to_numpy() for c in ("node", "n", "home"))
    n, guests = counts[answers], np.flatnonzero(home[answers] != table["cell"][0].as_py())
    homes, home_at = np.unique(home[answers[guests]], return_inverse=True)
    visits = table["visits"].combine_chunks()
    visitor, visited = pc.list_parent_indices(visits).to_numpy(), pc.list_flatten(visits).to_numpy()
    known = np.isin(visited, homes)
    meets = np.zeros((len(nodes), len(homes)), bool)
    meets[visitor[known], np.searchsorted(homes, visited[known])] = True
    guest_links = np.zeros(len(guests), np.int64)
    vectors = unit_rows(matrix(table["vector"].combine_chunks()))
    others, root = vectors[answers].T, np.arange(len(nodes))
    a, b, links = [], [], []
    for at in range(0, len(asks), _PRODUCT_ROWS):
        rows = asks[at : at + _PRODUCT_ROWS]
        own = rows[:, None] == answers
        close = (vectors[rows] @ others >= least) | own
        a += nodes[rows].tolist()
        b += nodes[rows].tolist()
        links += (close @ n - own.any(1)).tolist()
        asking, guest = np.nonzero(close[:, guests])
        once = ~meets[rows[asking], home_at[guest]]
        np.add.at(guest_links, guest[once], counts[rows[asking[once]]])
        for i, row in enumerate(rows):
            found = answers[close[i]]
            found = found[root[found] != root[row]]
            if len(found):
                roots, first = np.unique(root[found], return_index=True)
                root[np.isin(root, roots)] = root[row]
                a += [nodes[row]] * len(first)
                b += nodes[found[first]].tolist()
                links += [None] * len(first)
    linked = np.flatnonzero(guest_links)
    a += nodes[answers[guests[linked]]].tolist()
    b += nodes[answers[guests[linked]]].tolist()
    links += guest_links[linked].tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "links": pa.array(links, pa.int64())})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least `least`.

    `vectors` has vec_id, embedding (all of one length) and label. Returns one row per row:
    vec_id, n_links (other rows linked with it), component_id (the smallest id that links reach,
    its own included) and kept (whether that is its own).

    Rows without a label or with a vector that is null, zero or has null or non-finite components
    are linked with nothing. Repeated rows are linked with each other. Other columns are ignored.
    """
    source = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.col("embedding").alias("vector"))
    able = F.col("label").isNotNull() & usable("vector")
    distinct = source.where(able).groupBy("label", "vector").agg(F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("n"))
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    count = nodes.count()
    chosen = nodes.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    sample = unit_rows(matrix(chosen)) if count else np.zeros((1, 1))
    centroids = spherical_kmeans(sample, min(len(sample), CELLS, -(-count // CELL) or 1))
    kind = dict(nodes.dtypes)
    placed = materialize(
        nodes.select("label", "node", "n", "vector").mapInArrow(
            lambda b: _placed(b, centroids, least),
            f"label {kind['label']}, cell bigint, home bigint, visits array<bigint>, node bigint, n bigint, vector {kind['vector']}",
        ),
        "vector-cells",
    )
    found = materialize(
        _block_pairs(placed)
        .groupBy("label", "cell", "part")
        .applyInArrow(lambda t: _compared(t, least), "a bigint, b bigint, links bigint"),
        "vector-links",
    )
    reached = connected_components(found.where("links IS NULL").select("a", "b"))
    placed_ids = reached.join(nodes.select("node", "least_id"), "node")
    first = placed_ids.groupBy("component").agg(F.min("least_id").alias("first_id"))
    firsts = placed_ids.join(first, "component").select("node", "first_id")
    links = found.where("links IS NOT NULL").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = nodes.join(links, "node").join(firsts, "node", "left").select(
        "label", "vector", "links", F.coalesce("first_id", "least_id").alias("first_id")
    )
    joined = source.where(able).join(known, ["label", "vector"]).select("vec_id", "links", "first_id")
    alone = source.where(~able).select("vec_id", F.lit(0).cast("bigint"), F.col("vec_id"))
    return joined.union(alone).select(
        "vec_id", F.col("links").alias("n_links"), F.col("first_id").alias("component_id"),
        F.coalesce(F.col("first_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embeddings table."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
