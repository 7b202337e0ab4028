"""Approximate distinct counts per line with mergeable HyperLogLog sketches.

`hll_sketch_agg` builds one bounded sketch per group and task and merges them in the
final aggregation, so no distinct values are shuffled. While a sketch has seen few
values it stores them as a list of hashed coupons, which makes small counts exact; at
lg_k = 14 the relative standard error of large counts is about 0.8 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct non-null values of `col` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_distinct_by_line(log: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per line: exact row count and estimated distinct machines, operators, products."""
    return (
        log.where(F.col("line").isNotNull())
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            approx_distinct("machine", lg_k).alias("machines"),
            approx_distinct("operator", lg_k).alias("operators"),
            approx_distinct("product", lg_k).alias("products"),
        )
    )
