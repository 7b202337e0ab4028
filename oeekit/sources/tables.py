"""Reading the stored tables.

Every table is a Parquet dataset; the reader never lists the whole warehouse, it opens the
one dataset it is given, so filters and column choices of later operators reach the scan
(Parquet filter pushdown and column pruning).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from oeekit.schema import LOG_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables (`<name>.parquet`)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole stored production log, its 17 columns in table order.

    Extra storage-only columns (such as a partition column) are dropped so that every
    operator sees the same schema.
    """
    return spark.read.parquet(path).select(*LOG_COLUMNS)
