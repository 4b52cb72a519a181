"""Runtime helpers for the corpus operators: ship code to executors and free memory and disk space."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ludomart.scratch import scratch_scope, get_scratch_root
from ludomart.sources.files import Folder

_ARCHIVE = "ludomart.zip"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ship_lock = threading.Lock()


def ship_code(spark: SparkSession) -> None:
    """Ship this package once per application so Python workers can import it without having it installed."""
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if package_dir.is_dir() and not any(
            file.endswith(f"/{_ARCHIVE}") for file in spark.sparkContext.listFiles
        ):
            folder = Folder(spark, f"{get_scratch_root(spark)}/code-{uuid.uuid4().hex}")
            folder.add_bytes(_ARCHIVE, _zip_package(package_dir))
            spark.sparkContext.addPyFile(f"{folder.uri}/{_ARCHIVE}")


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()


def release_memory() -> None:
    """Release unused memory held by a Python worker's allocators, which would otherwise accumulate across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope in which Spark also deletes each step's shuffle files once the step is materialized.

    Otherwise the files remain until garbage collection, and a job needs disk space for all its steps at once.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with scratch_scope(spark) as persist_result:
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
