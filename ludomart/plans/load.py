"""Raw layer ingestion: full loads of dimensions and incremental loads of facts over a lookback window."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.defaults import LOOKBACK
from ludomart.functions.cleaning import to_staging
from ludomart.functions.times import timestamp_literal, parse_instant
from ludomart.schemas import DIMENSIONS, FACTS, LOADED_AT, TABLES, Table
from ludomart.session import run_concurrently
from ludomart.shop import Shop
from ludomart.sources.stored import BatchId

log = logging.getLogger(__name__)

# Writer ID under which each table records its last committed load batch.
LOADER = "load"

# Called after every write with the layer, table name and row count.
ProgressCallback = Callable[[str, str, int], None]


def log_progress(layer: str, table: str, rows: int) -> None:
    log.info("%s.%s: %d rows", layer, table, rows)


@dataclass(frozen=True)
class Run:
    """A load run, defined by its load timestamp and the earliest event time it reads."""

    time: datetime
    since: datetime

    @classmethod
    def at(
        cls, time: str | datetime | None = None, since: str | datetime | None = None
    ) -> "Run":
        """Create a run. ``time`` defaults to now; a missing or empty ``since`` defaults to seven days earlier."""
        run_time = parse_instant(time) if time else datetime.now(UTC)
        return cls(run_time, parse_instant(since) if since else run_time - LOOKBACK)

    @property
    def batch(self) -> BatchId:
        return BatchId(
            LOADER, f"{self.time.isoformat()} since {self.since.isoformat()}"
        )


def extract(shop: Shop, table: Table, since: datetime) -> DataFrame:
    """Read and clean a source table: all rows for a dimension, or rows from ``since`` onward for a fact."""
    df = shop.live(table)
    if table in FACTS:
        df = df.filter(F.col(table.event_time) >= timestamp_literal(since))
    return to_staging(df, table)


def load_table(
    shop: Shop, table: Table, run: Run, on_progress: ProgressCallback = log_progress
) -> int:
    """Append one table's rows to the raw layer with the run's load timestamp, and return the row count.

    Facts are staged first, so the source is read once even if the append has to be retried.
    Writes completed by an earlier attempt of the same run are skipped.
    """
    df = extract(shop, table, run.since)
    if table in FACTS:
        staging = shop.warehouse.staging(table)
        if not staging.holds(run.batch):
            staging.truncate()
        on_progress("tmp", table.name, staging.append(df, run.batch))
        df = staging.read()
    count = shop.warehouse.raw(table).append(
        df.withColumn(LOADED_AT, timestamp_literal(run.time)), run.batch
    )
    on_progress("raw", table.name, count)
    return count


def load_raw(
    shop: Shop,
    run: Run,
    tables: Sequence[Table] = TABLES,
    on_progress: ProgressCallback = log_progress,
    workers: int = 4,
) -> dict[str, int]:
    """Load the dimensions, then the facts, and return the number of rows loaded per table."""
    row_counts = {}
    for group in (DIMENSIONS, FACTS):
        selected = [table for table in group if table in tables]
        counts = run_concurrently(
            shop.spark,
            lambda table: load_table(shop, table, run, on_progress),
            selected,
            workers,
        )
        row_counts.update((table.name, count) for table, count in zip(selected, counts))
    return row_counts
