"""Streaming file sources and a runner that writes micro-batches to stored tables."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ludomart.schemas import Table
from ludomart.scratch import materialize, scratch_scope
from ludomart.sources.stored import BatchId
from ludomart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A file feed of a table's source rows or, if ``raw`` is set, its row versions with load timestamps."""

    table: Table
    raw: bool = False

    @property
    def name(self) -> str:
        return f"raw_{self.table.name}" if self.raw else self.table.name


@dataclass(frozen=True)
class Landing:
    """A folder for incoming Parquet files, with one subfolder per feed."""

    spark: SparkSession
    folder: str
    batch_bytes: int = 64 * 2**30

    def path(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.name}"

    def read(self, feed: Feed) -> DataFrame:
        # Raise maxFileAge: by default, Spark skips files over a week older than the newest one it has seen.
        return (
            self.spark.readStream.schema(
                feed.table.raw_schema if feed.raw else feed.table.schema
            )
            .options(maxBytesPerTrigger=self.batch_bytes, maxFileAge="36500d")
            .parquet(self.path(feed))
        )


@dataclass(frozen=True)
class Stream:
    """A streaming job that passes each micro-batch of ``rows`` to ``apply``; ``result`` reads the output so far.

    On restart, Spark replays the unfinished batch with the same batch ID, so ``apply`` must either
    be idempotent or tag its writes with that ID. The checkpoint is stored in the warehouse,
    alongside the tables whose progress it tracks.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    apply: Callable[[DataFrame, BatchId], object]
    result: Callable[[], DataFrame]
    # Whether to materialize each batch to scratch space first, so ``apply`` can read it more than once.
    staged: bool = True

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or with ``availableNow`` if omitted."""
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.warehouse.root}/_streams/{self.name}")
        )
        with _use_default_settings(self.warehouse.spark, STATE_STORE_SETTINGS):
            return (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start().awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        spark = self.warehouse.spark
        with scratch_scope(spark):
            self.apply(
                materialize(batch_df, spark) if self.staged else batch_df,
                BatchId(self.name, batch_number),
            )
        log.info("%s: batch %d is stored", self.name, batch_number)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. A query copies them at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
