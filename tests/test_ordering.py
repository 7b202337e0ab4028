"""Ranks over more groups than Spark's range sample covers."""

from __future__ import annotations

from pyspark.sql import functions as F

from oeekit.operators.ordering import ranked_running_total


def test_ranks_are_complete_on_large_input(spark):
    rows = spark.range(60_000).select(
        F.concat(F.lit("k"), F.pmod(F.xxhash64("id"), F.lit(10**9))).alias("key"),
        (F.col("id") % 97).cast("double").alias("value"),
        F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("other"),
    ).repartition(8)
    for _ in range(2):
        ranked = ranked_running_total(rows, [F.col("value").desc(), F.col("key")], "value").collect()
        ordered = sorted(ranked, key=lambda r: (-r["value"], r["key"]))
        assert [r["rank"] for r in ordered] == list(range(1, 60_001))
        assert ordered[-1]["running"] == sum(r["value"] for r in ranked)
