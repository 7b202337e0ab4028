"""Embedding operators against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from oeekit.llm import near_vectors, nearest
from oeekit.llm.near_vectors import near_duplicate_vectors
from oeekit.llm.nearest import nearest_neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(500, 16))
    near = base[:60] + rng.normal(size=(60, 16)) * 0.03
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate([base, near, base[:10]]))]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15]
    return spark.createDataFrame(
        rows + [(900 + i, v, 1) for i, v in enumerate(odd)] + [(950, base[0].tolist(), None)], "vec_id bigint, embedding array<double>, label int"
    )


def _usable(rows):
    return [r for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]


@pytest.mark.parametrize("cell", [near_vectors.CELL, 20])
def test_links_equal_all_pairs(vectors, monkeypatch, cell):
    monkeypatch.setattr(near_vectors, "CELL", cell)  # one cell, or 28 of them with links across their borders
    rows = vectors.collect()
    found = {r.vec_id: r for r in near_duplicate_vectors(vectors).collect()}
    assert len(found) == len(rows)
    labelled = [r for r in _usable(rows) if r.label is not None]
    x = np.array([r.embedding for r in labelled])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r.label for r in labelled])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    assert [found[r.vec_id].n_links for r in labelled] == (linked.sum(1) - 1).tolist()
    reach = np.linalg.matrix_power(linked.astype(float), 8) > 0
    assert [found[r.vec_id].component_id for r in labelled] == [labelled[i].vec_id for i in reach.argmax(1)]
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903, 950))


def test_a_large_group_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL", 20)
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    x = np.repeat(1 + np.random.default_rng(6).normal(size=(500, 6)) * 0.12, [2] * 50 + [1] * 450, axis=0)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((x @ x.T >= 0.98).sum(1) - 1))


def test_no_task_holds_a_whole_large_group(spark, monkeypatch):
    compared = near_vectors._compared

    def bounded(table, least):
        assert table.num_rows <= 300, f"{table.num_rows} vectors in one task"
        return compared(table, least)

    monkeypatch.setattr(near_vectors, "_compared", bounded)
    for name in {"BLOCK", "STEP"} & set(vars(near_vectors)):
        monkeypatch.setattr(near_vectors, name, 100)
    x = 1 + np.random.default_rng(5).normal(size=(600, 8)) * 0.1
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.98
    reach = np.linalg.matrix_power(linked.astype(float), 16) > 0
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (linked[i].sum() - 1, reach[i].argmax()) for i in range(600)}


def _recall(vectors, found, count):
    """Share of the exact neighbours that were found; ranks and scores must be exact."""
    rows = _usable(vectors.collect())
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    hits, queries = 0, [i for i in ids if i % 20 == 0]
    own = {q: sorted((r for r in found if r.query_id == q), key=lambda r: r.rank) for q in queries}
    for q in queries:
        score = dict(zip(ids.tolist(), (x @ x[ids == q][0]).tolist()))
        order = sorted((i for i in score if i != q), key=lambda i: (-score[i], i))[:count]
        assert [r.rank for r in own[q]] == list(range(1, count + 1))
        assert np.allclose([r.score for r in own[q]], [score[r.vec_id] for r in own[q]])
        hits += len({r.vec_id for r in own[q]} & set(order))
    return hits / count / len(queries)


def test_nearest_reach_the_exact_ones(vectors):
    assert _recall(vectors, nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10).collect(), 10) >= 0.9


def test_nearest_over_many_shards(spark, vectors, monkeypatch):
    """Vectors without any grouping need all shards; grouped ones are found in the closest cells."""
    monkeypatch.setattr(nearest, "SHARD", 60)
    monkeypatch.setattr(nearest, "QUERIES", 7)
    assert _recall(vectors, nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10, probes=None).collect(), 10) >= 0.9
    rng = np.random.default_rng(4)
    x = rng.normal(size=(30, 1, 12)) * 3 + rng.normal(size=(30, 50, 12))
    grouped = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x.reshape(-1, 12))], "vec_id bigint, embedding array<double>")
    assert _recall(grouped, nearest_neighbours(grouped, grouped.where("vec_id % 20 = 0"), 10).collect(), 10) >= 0.9


def test_no_vectors(vectors):
    none = vectors.where("false")
    assert near_duplicate_vectors(none).isEmpty() and nearest_neighbours(none, none).isEmpty()
