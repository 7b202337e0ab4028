"""Streaming reads of Parquet tables: a folder that files are added to, or one named
table file inside a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oeekit.schema import LOG_COLUMNS
from oeekit.sinks.store import GENERATION_COLUMN


def stream_folder(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files added to `folder`, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Stream table `name` of a folder of `<name>.parquet` tables, each a file or a folder.

    Written as a pattern, the path may be either.
    """
    return spark.readStream.schema(schema).parquet(os.path.join(tables_dir, f"{name}.parque[t]"))


def table_schema(spark: SparkSession, tables_dir: str, name: str) -> StructType:
    """The stored schema of a table (read from its Parquet footer)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).schema


def stream_log_table(spark: SparkSession, table: str) -> DataFrame:
    """Stream the rows appended to the stored log table (see `oeekit.sinks.store`): the log's 17
    columns and the generation that each row was stored in."""
    return spark.readStream.table(table).select(*LOG_COLUMNS, GENERATION_COLUMN)
