"""Source mixing: targets by hand, words taken, and the same mix however rows are read."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oeekit.llm.mixing import TASK_SLOTS, mix_sources, mixed_sources, mixture_slots

WORDS = r"[^\x20\x09-\x0D]+"


def targets_by_hand(sizes, most=3):
    """Raise all sources together by weight; one that reaches its bound stays there."""
    places = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(places)}
    left, open_, target = float(sum(sizes.values())), set(places), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > most * sizes[s]}
        target |= {s: float(most * sizes[s]) for s in full} or {s: share * weight[s] for s in open_}
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


@pytest.fixture(scope="module")
def folder(spark, prose, tmp_path_factory):
    """Made-up documents: a large source, small ones, one without a name, empty texts and repeated rows."""
    rows = [(i, prose(i % 90, i), "large") for i in range(400)] + [(1000 + i, prose(50, i), f"small {i:02}") for i in range(40)]
    rows += [(2000 + i, prose(30, i), None) for i in range(20)] + [(3000, None, "large"), (3001, "", "empty")] + [(3002, prose(70, 5), "large")] * 3
    path = tmp_path_factory.mktemp("mix")
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").coalesce(1).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_taken_words_follow_the_targets(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    found = mixed_sources(spark, folder).collect()
    source = {d.doc_id: d.source for d in docs}
    sizes, taken = Counter({s: 0 for s in source.values()}), Counter()
    for d in docs:
        sizes[d.source] += len(re.findall(WORDS, d.text or ""))
    target = targets_by_hand(sizes)
    assert len(found) == len(docs)
    for row in found:
        own = source[row.doc_id]
        assert row.source_size == sizes[own] and row.target == pytest.approx(target[own])
        assert 0 <= row.taken <= 3 * row.size and bool(row.shards) == (row.taken > 0)
        taken[own] += row.taken
    for own, words in target.items():
        assert abs(taken[own] - words) <= max(2, 0.04 * words), own


def test_the_mix_does_not_depend_on_reading(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.orderBy(F.rand(3)).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(mixed_sources(spark, folder)) == rows(mixed_sources(spark, str(tmp_path)))
    assert rows(mix_sources(docs)) == rows(mix_sources(spark.read.parquet(f"{tmp_path}/documents.parquet")))


def test_slots_use_each_block_before_one_again(spark):
    sources = spark.createDataFrame([(0, 640_000, 900_000.0, 64), (1, 7, 20.0, 1)], "place long, source_size long, target double, width long")
    for place, blocks in ((0, 10_000), (1, 7)):
        times = [r["count"] for r in mixture_slots(sources).where(f"place = {place}").groupBy("block").count().collect()]
        assert len(times) == blocks and max(times) - min(times) <= 1


def test_no_executor_or_driver_holds_all_slots(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for mix in (mixed_sources(spark, folder), mix_sources(docs)):
        plan = mix._jdf.queryExecution().executedPlan().toString()
        assert set(re.findall(r"(\w+Join) \[place#\d+, block#", plan)) == {"SortMergeJoin"}


def test_texts_are_not_broadcast(spark, folder):
    plan = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\w+Join", plan).group() == "SortMergeJoin"  # the last join, which adds the texts


def test_many_slots_are_made_by_several_tasks(spark):
    blocks = 3 * TASK_SLOTS
    source = (0, 64 * blocks, 64.0 * blocks, 64)
    slots = mixture_slots(spark.createDataFrame([source], "place long, source_size long, target double, width long"))
    sizes = [row["count"] for row in slots.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == blocks and max(sizes) < blocks
