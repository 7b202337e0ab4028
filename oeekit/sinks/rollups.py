"""OEE grain sums of the stored log, kept current batch by batch.

Batches of the log never change once they are stored, so the sums of each are computed once, from
its own rows, and are kept beside the log in the table `<log>_grain`. The sums of a grain group are
those of all batches added up. So an append costs what the appended rows cost, and whoever asks for
OEE reads grain groups instead of log rows, and of a period only its months.

The table has the log's storage columns. An emptied or merged log is a new generation, whose
batches have sums of their own.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeekit.config import DEFAULT_CONFIG, OeeConfig
from oeekit.operators.oee import GRAIN_COLUMNS, grain_sums, keys_present, oee_factors, oee_losses
from oeekit.schema import GRAIN_KEYS
from oeekit.sinks.store import (
    BATCH_COLUMN,
    GENERATION_COLUMN,
    MONTH_COLUMN,
    in_months,
    log_generation,
    partition_clause,
    read_stored,
    stored_batches,
    table_location,
)

SUM_COLUMNS = {"downtime": "double", "quantity": "double", "scrap": "double", "incidents": "bigint", "log_rows": "bigint"}


def rollup_table(log_table: str) -> str:
    """Name of the table with the grain sums of a log."""
    return log_table + "_grain"


def refresh_rollups(spark: SparkSession, log_table: str) -> int:
    """Compute the grain sums of the log's batches that have none yet; returns how many there were.

    Only the partitions of these batches are read. Sums are written to a folder of their own before
    they become part of the table, so a run that stops in between leaves nothing to be read, and of
    two runs at the same moment the table takes one.
    """
    rollups = rollup_table(log_table)
    columns = [f"{k} {'date' if k == 'day' else 'string'}" for k in GRAIN_KEYS] + [f"{c} {t}" for c, t in SUM_COLUMNS.items()]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {rollups} ({', '.join(columns)}, {GENERATION_COLUMN} int, {BATCH_COLUMN} string, "
        f"{MONTH_COLUMN} string) USING parquet PARTITIONED BY ({GENERATION_COLUMN}, {BATCH_COLUMN}, {MONTH_COLUMN})"
    )
    generation = log_generation(spark, log_table)
    new = sorted(stored_batches(spark, log_table, generation) - stored_batches(spark, rollups, generation))
    if not new:
        return 0
    spark.catalog.refreshTable(log_table)
    rows = spark.table(log_table).where((F.col(GENERATION_COLUMN) == generation) & F.col(BATCH_COLUMN).isin(new))
    folder = posixpath.join(table_location(spark, rollups), "sums-" + uuid.uuid4().hex)
    sums = grain_sums(rows, [BATCH_COLUMN, MONTH_COLUMN]).select(*GRAIN_KEYS, *SUM_COLUMNS, BATCH_COLUMN, MONTH_COLUMN)
    few_files = sums.hint("rebalance", BATCH_COLUMN, MONTH_COLUMN).sortWithinPartitions(BATCH_COLUMN, MONTH_COLUMN, "day")
    few_files.write.partitionBy(BATCH_COLUMN, MONTH_COLUMN).parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    for batch in store.listStatus(path):
        if not batch.isDirectory():
            continue
        name = unquote(batch.getPath().getName().split("=", 1)[1])
        months = [m.getPath() for m in store.listStatus(batch.getPath())]
        added = (partition_clause(generation, name, m.getName().split("=")[1], m.toString()) for m in months)
        spark.sql(f"ALTER TABLE {rollups} ADD IF NOT EXISTS {' '.join(added)}")
    spark.catalog.refreshTable(rollups)
    return len(new)


def read_rollups(
    spark: SparkSession, log_table: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Grain sums of each batch of the log as it stands now, after computing those that are
    missing; with `first` or `last`, those of the days between them."""
    refresh_rollups(spark, log_table)
    return in_months(read_stored(spark, rollup_table(log_table), log_generation(spark, log_table)), first, last)


def stored_grain(
    spark: SparkSession,
    log_table: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
    cfg: OeeConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The OEE grain of the stored log, from its kept sums: equal to `oee_grain` over its rows."""
    batches = read_rollups(spark, log_table, first, last)
    sums = batches.where(keys_present()).groupBy(*GRAIN_KEYS).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])
    return oee_losses(oee_factors(sums, cfg), cfg).select(*GRAIN_COLUMNS)
