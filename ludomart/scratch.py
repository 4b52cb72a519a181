"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from ludomart.sources.files import Folder

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="ludomart-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_temp_folder().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root and register it with the active scratch scope, if any."""
    folder = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the scratch folders created inside the block.

    DataFrames that read from them must be written or collected inside the block, or be passed to the
    yielded function, which materializes them in the enclosing scope.
    """
    outer_context = copy_context()
    created_folders = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            Folder(spark, folder).remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, using ``spark`` if given.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics, so the result is broadcast only if it is actually small.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
