"""A Parquet table with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted write loses data and a table cannot be
rewritten from itself. Here Spark writes every change to a new folder, and a small commit file then
lists the folders that make up the table::

    <table>/write=00000007-<id>/year_month=2025-03/part-....parquet
    <table>/_commits/00000007.json

Files are never deleted, so a DataFrame keeps reading the snapshot it was created from. A table supports
one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludomart.functions.times import utc_month
from ludomart.schemas import MONTH_COLUMN
from ludomart.sources.files import Folder

Transform = Callable[[DataFrame], DataFrame]


class BatchId(NamedTuple):
    """Idempotency key for a write, so that replaying a writer's last batch after a restart is a no-op."""

    writer: str
    label: str | int


@dataclass(frozen=True)
class Commit:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    # The label and row count of each writer's last batch.
    batches: dict[str, dict] = field(default_factory=dict)

    def rows_of(self, batch: BatchId | None) -> int | None:
        """Return the row count of ``batch`` if it is its writer's last committed batch, otherwise None."""
        last_batch = self.batches.get(batch.writer) if batch else None
        return (
            last_batch["rows"]
            if last_batch and last_batch["label"] == batch.label
            else None
        )


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str], **options
) -> DataFrame:
    """Read ``paths`` with the given schema, or return an empty DataFrame if there are no paths."""
    if not paths:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).options(**options).parquet(*paths)


def _commit_file(commit_number: int) -> str:
    return f"_commits/{commit_number:08d}.json"


def _write_prefix(commit_number: int) -> str:
    return f"write={commit_number:08d}-"


def _parse_partition_month(folder: str) -> str | None:
    name, _, month = folder.rpartition("/")[2].partition("=")
    return month if name == MONTH_COLUMN else None


def get_partition_months(folders: Iterable[str]) -> set[str] | None:
    """Return the partition months of ``folders``, or None if one is unpartitioned and may contain any month."""
    months = set(map(_parse_partition_month, folders))
    return None if None in months else months


def _may_contain_months(folder: str, months: Collection[str] | None) -> bool:
    """Check whether ``folder`` may contain any of ``months``. External files are unpartitioned, so always match."""
    return months is None or _parse_partition_month(folder) in (*months, None)


class StoredTable:
    """A Parquet table, optionally partitioned by the month of ``event_time`` and sorted by that column within files.

    This lets time filters skip files and row groups. ``year_month`` need not be in the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        event_time: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._event_time = event_time

    @property
    def path(self) -> str:
        return self._folder.uri

    @property
    def month(self) -> Column:
        """The column expression for a row's partition month."""
        return (
            F.col(MONTH_COLUMN)
            if MONTH_COLUMN in self.schema.names
            else utc_month(self._event_time)
        )

    def exists(self) -> bool:
        return self._folder.has(_commit_file(1))

    def folders(self) -> list[str]:
        """Return the data folders in the latest commit."""
        return self._head().folders

    def holds(self, batch: BatchId) -> bool:
        return self._head().rows_of(batch) is not None

    def parts(self) -> list[str]:
        """Return the data folder names, which consumers use to track their progress. Names are never reused."""
        return [self._part_name(folder) for folder in self.folders()]

    def read_parts(self, parts: Iterable[str]) -> DataFrame:
        return self._read([self._part_folder(name) for name in parts])

    def forget_batch(self, writer: str) -> None:
        """Clear the record of a writer's last batch so that it can be written again."""
        head = self._head()
        self._commit(
            head,
            head.folders,
            {
                name: last_batch
                for name, last_batch in head.batches.items()
                if name != writer
            },
        )

    def months(self, min_folders: int = 1) -> list[str]:
        """Return the sorted months with at least ``min_folders`` partition folders, using only metadata."""
        counts = Counter(filter(None, map(_parse_partition_month, self.folders())))
        return sorted(month for month, count in counts.items() if count >= min_folders)

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, which is empty if the table was never written.

        If ``months`` is given, other partitions are pruned without listing their files.
        """
        df = self._read(
            [path for path in self.folders() if _may_contain_months(path, months)]
        )
        return df if months is None else df.filter(self.month.isin(list(months)))

    def create(self, external_paths: Sequence[str] = ()) -> None:
        """Create the table if it does not exist, either empty or referencing external Parquet files in place."""
        external_folders = [Folder(self.spark, path) for path in external_paths]
        if missing_paths := [
            folder.uri for folder in external_folders if not folder.exists()
        ]:
            raise FileNotFoundError(f"there is nothing at {', '.join(missing_paths)}")
        if not self.exists():
            self._commit(Commit(), [folder.uri for folder in external_folders], {})

    def truncate(self) -> None:
        self._commit(self._head(), [], {})

    def append(self, df: DataFrame, batch: BatchId | None = None) -> int:
        """Append ``df``, matching columns by name, and return its row count."""
        head = self._head()
        return self._store(self._regrouped(df), head, head.folders, batch)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole table with ``df`` and return its row count."""
        return self._store(self._regrouped(df), self._head(), [], None)

    def rewrite(
        self,
        transform: Transform,
        months: Collection[str] | None = None,
        batch: BatchId | None = None,
        regroup: bool = True,
    ) -> int:
        """Rewrite ``months``, or the whole table, by applying ``transform``, and return the number of rows written.

        Other partitions keep their files, and partitions left empty are dropped. If the transform only
        filters, pass ``regroup=False`` to skip rebalancing by month and avoid a shuffle.
        """
        if months is not None and not months:
            return 0
        head = self._head()
        df = transform(
            self._read(
                [path for path in head.folders if _may_contain_months(path, months)]
            )
        )
        retained_folders = [
            path for path in head.folders if not _may_contain_months(path, months)
        ]
        return self._store(
            self._regrouped(df) if regroup else df, head, retained_folders, batch
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders that the table owns but no longer references, for a retention job to expire.

        In-progress writes are excluded, since their folder names carry the next commit number.
        """
        head, written_folders = self._head(), set()
        for name in self._folder.names():
            if name.startswith("write=") and name < _write_prefix(head.number + 1):
                written_folders.update(
                    self._month_folders(f"{self.path}/{name}")
                    or [f"{self.path}/{name}"]
                )
        return sorted(written_folders - set(head.folders))

    def _store(
        self,
        df: DataFrame,
        head: Commit,
        retained_folders: list[str],
        batch: BatchId | None,
    ) -> int:
        """Write ``df`` and commit it along with ``retained_folders``, unless the batch is already committed."""
        if (row_count := head.rows_of(batch)) is not None:
            return row_count
        written_folders, row_count = self._write(
            df, f"{self.path}/{_write_prefix(head.number + 1)}{uuid.uuid4().hex}"
        )
        batch_metadata = (
            {batch.writer: {"label": batch.label, "rows": row_count}} if batch else {}
        )
        self._commit(
            head, retained_folders + written_folders, head.batches | batch_metadata
        )
        return row_count

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if folders and MONTH_COLUMN in self.schema.names:
            return read_parquet(
                self.spark, self.schema, folders, basePath=self.path
            ).to(self.schema)
        return read_parquet(self.spark, self.schema, folders)

    def _regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by month to avoid every task writing a small file into every partition.

        Spark splits large months across multiple tasks and coalesces small ones.
        """
        if not self._event_time:
            return df
        return df.withColumn(MONTH_COLUMN, self.month).hint("rebalance", MONTH_COLUMN)

    def _write(self, df: DataFrame, folder: str) -> tuple[list[str], int]:
        observation = Observation()
        df = df.to(self.schema).observe(observation, F.count("*").alias("rows"))
        if self._event_time:
            sorted_df = df.withColumn(MONTH_COLUMN, self.month).sortWithinPartitions(
                MONTH_COLUMN, self._event_time
            )
            sorted_df.write.partitionBy(MONTH_COLUMN).parquet(folder)
            written_folders = self._month_folders(folder)
        else:
            df.write.parquet(folder)
            written_folders = [folder]
        return written_folders, observation.get.get("rows", 0)

    def _month_folders(self, write_path: str) -> list[str]:
        return [
            f"{write_path}/{name}"
            for name in Folder(self.spark, write_path).names()
            if _parse_partition_month(name)
        ]

    def _head(self) -> Commit:
        """Return the latest commit, found by exponential search because streaming creates too many to list."""
        low, high = 0, 1
        while self._folder.has(_commit_file(high)):
            low, high = high, 2 * high
        while (mid := (low + high) // 2) > low:
            low, high = (
                (mid, high) if self._folder.has(_commit_file(mid)) else (low, mid)
            )
        if low == 0:
            return Commit()
        manifest = json.loads(self._folder.read_text(_commit_file(low)))
        return Commit(
            low,
            [self._part_folder(name) for name in manifest["folders"]],
            manifest["batches"],
        )

    def _part_name(self, folder: str) -> str:
        """Return ``folder`` relative to the table root if it is inside it, so that a copied warehouse still works."""
        return folder.removeprefix(f"{self.path}/")

    def _part_folder(self, name: str) -> str:
        return f"{self.path}/{name}" if name.startswith("write=") else name

    def _commit(self, head: Commit, folders: list[str], batches: dict) -> None:
        manifest = {
            "columns": {
                column.name: column.dataType.simpleString() for column in self.schema
            },
            "folders": [self._part_name(folder) for folder in folders],
            "batches": batches,
        }
        self._folder.add_text(
            _commit_file(head.number + 1), json.dumps(manifest, indent=1)
        )
