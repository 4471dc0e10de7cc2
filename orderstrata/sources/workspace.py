"""Storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderstrata.sources.folders import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_work_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset and get a temporary folder.
    """
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="orderstrata-")


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    path = f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    _scoped_work_folders.get([]).append(path)
    return path


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the work folders created inside a ``with`` block when it exits.

    Results may be read lazily from those folders, so write or collect them inside the block.
    Work folders created outside any scope, and all other contents of the shared folder, are kept.
    """
    created_paths: list[str] = []
    token = _scoped_work_folders.set(created_paths)
    try:
        yield
    finally:
        _scoped_work_folders.reset(token)
        for path in created_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new work folder as Parquet and read it back.

    This truncates the lineage like a checkpoint, but also allows column pruning and predicate
    pushdown, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_work_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
