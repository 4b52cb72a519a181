"""A folder of Parquet tables exported from the source database and, optionally, the raw layer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ludomart.schemas import CATALOG, Table


@dataclass(frozen=True)
class Export:
    """A folder with ``<table>.parquet`` for source tables and ``raw_<table>.parquet`` for their history."""

    spark: SparkSession
    folder: str
    # Whether the export also includes history for genres, developers and games.
    catalog_history: bool = False

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def history_paths(self, table: Table) -> list[str]:
        """Return the paths of the table's raw history, or an empty list if it is not exported."""
        is_exported = self.catalog_history or table not in CATALOG
        return [f"{self.folder}/raw_{table.name}.parquet"] if is_exported else []
