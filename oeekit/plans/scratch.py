"""Where jobs keep intermediate and derived data: under the cluster's shared checkpoint
folder (`spark.checkpoint.dir`), never on a machine-local path."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: Folders that the running job has made for itself.
_OWN_FOLDERS: ContextVar[list[str] | None] = ContextVar("own_folders", default=None)


@contextmanager
def scratch_job(spark: SparkSession) -> Iterator[None]:
    """A job whose materialized copies go when it ends, whether or not it succeeds.

    Nothing that is read from them may leave the job. A job inside another one belongs to that.
    """
    if _OWN_FOLDERS.get() is not None:
        yield
        return
    own: list[str] = []
    token = _OWN_FOLDERS.set(own)
    try:
        yield
    finally:
        _OWN_FOLDERS.reset(token)
        for folder in own:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (`spark.checkpoint.dir`, or the
    SparkContext's checkpoint directory)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    return posixpath.join(checkpoint_root(spark), "oeekit", purpose, uuid.uuid4().hex)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet to a fresh folder under the checkpoint root and read it back.

    Like a reliable checkpoint it cuts the lineage (a lost executor does not recompute
    the shuffles behind it), but the result is columnar: each later reader scans only the
    columns it needs.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, purpose)
    if (own := _OWN_FOLDERS.get()) is not None:
        own.append(folder)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def checkpoint_in_order(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of `df`, which keeps its partitions and their order, as files don't."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    kept = df.checkpoint()
    if (own := _OWN_FOLDERS.get()) is not None:
        own.append(kept._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get())
    return kept


def store_bytes(spark: SparkSession, path: str, data: bytes) -> str:
    """Write one file through Hadoop's file system API, so that `path` may lie in any store
    that Spark reaches. Returns the full path."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    out = store.create(target, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    return store.makeQualified(target).toString()
