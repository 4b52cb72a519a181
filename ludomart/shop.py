"""Data access layer for jobs and reports: a source and the warehouse loaded from it."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ludomart.functions.cleaning import to_staging
from ludomart.operators.versions import latest
from ludomart.schemas import CATALOG, TABLES, Table
from ludomart.scratch import new_scratch_path
from ludomart.sources.exports import Export
from ludomart.sources.stored import read_parquet
from ludomart.sources.warehouse import Warehouse


class Source(Protocol):
    def read(self, table: Table) -> DataFrame:
        """Read the current contents of a source table with its declared schema."""


@dataclass(frozen=True)
class Shop:
    """Access to the shop's tables. Without a warehouse, the source must be an export that includes raw history."""

    spark: SparkSession
    source: Source | None
    warehouse: Warehouse | None = None

    def live(self, table: Table) -> DataFrame:
        """Return the source table unioned with the rows accepted during admission."""
        if self.source is None:
            raise ValueError(f"reading {table.name} needs a source, and none was given")
        source_df = self.source.read(table)
        if self.warehouse and (
            accepted_paths := self.warehouse.accepted(table).folders()
        ):
            return source_df.unionByName(
                read_parquet(self.spark, table.schema, accepted_paths)
            )
        return source_df

    def history(self, table: Table) -> DataFrame:
        """Return every record version loaded into the raw layer, including duplicates."""
        return read_parquet(self.spark, table.raw_schema, self._history_paths(table))

    def current(self, table: Table) -> DataFrame:
        """Return the latest raw record per id. Catalog tables that were never loaded fall back to the source."""
        if (
            table in CATALOG
            and self.source is not None
            and not self._history_paths(table)
        ):
            return to_staging(self.live(table), table)
        return latest(self.history(table))

    def sandbox(self, *tables: Table) -> "Shop":
        """Return a shop with a new, isolated warehouse whose raw layer is seeded with the history of ``tables``.

        It inherits all accepted and quarantined rows. No data is copied: the sandbox references the same
        files, which jobs never modify.
        """
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "sandbox"))
        for table in tables:
            if paths := self._history_paths(table):
                warehouse.raw(table).create(paths)
        for table in TABLES if self.warehouse else ():
            for get_stored_table in (Warehouse.accepted, Warehouse.quarantine):
                if paths := get_stored_table(self.warehouse, table).folders():
                    get_stored_table(warehouse, table).create(paths)
        return Shop(self.spark, self.source, warehouse)

    def _history_paths(self, table: Table) -> list[str]:
        if self.warehouse:
            return self.warehouse.raw(table).folders()
        if isinstance(self.source, Export):
            return self.source.history_paths(table)
        raise ValueError(
            f"reading the history of {table.name} needs a warehouse or an export"
        )


# Input to reports, audits and dry runs: the path of an export, or an existing Shop.
ShopOrPath = str | Shop


def open_shop(
    spark: SparkSession, data: ShopOrPath, catalog_history: bool = False
) -> Shop:
    return (
        data
        if isinstance(data, Shop)
        else Shop(spark, Export(spark, str(data), catalog_history))
    )
