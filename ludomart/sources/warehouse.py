"""Warehouse with staging (``tmp``), versioned raw (``raw``) and mart (``mart``) layers under one root path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ludomart.operators.joins import union_all
from ludomart.schemas import FACTS, MARTS, TABLES, TEXT, Mart, Table, get_request_table
from ludomart.sources.files import Folder
from ludomart.sources.stored import StoredTable


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(
        self, layer: str, name: str, schema: StructType, **table_options
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.root}/{layer}/{name}", schema, **table_options
        )

    def staging(self, table: Table) -> StoredTable:
        return self.table("tmp", table.name, table.staging_schema)

    def raw(self, table: Table) -> StoredTable:
        """Return the raw table. Facts are partitioned by event month; dimensions are full snapshots."""
        return self.table(
            "raw",
            table.name,
            table.raw_schema,
            event_time=table.event_time if table in FACTS else None,
        )

    def mart(self, mart: Mart) -> StoredTable:
        return self.table("mart", mart.name, mart.schema, event_time=mart.date)

    def built_from(self, mart: Mart) -> StoredTable:
        """Return the lineage table listing each raw ``part`` a mart reflects. If empty, the lineage is unknown."""
        return self.table(
            "mart", f"{mart.name}_built_from", StructType().add("part", TEXT)
        )

    def accepted(self, table: Table) -> StoredTable:
        """Return the table of rows accepted by admission, with the source schema plus ``request_id``."""
        return self.table(
            "accepted",
            table.name,
            StructType([*table.schema]).add("request_id", LongType()),
        )

    def quarantine(self, table: Table) -> StoredTable:
        """Return the table of requests rejected by admission, stored unmodified with their ``status``."""
        return self.table(
            "quarantine",
            table.name,
            StructType([*get_request_table(table).schema]).add("status", TEXT),
        )

    def create(self) -> None:
        """Create any missing staging, raw and mart tables as empty tables."""
        for table in self._declared().values():
            table.create()

    def tables(self) -> dict[tuple[str, str], StoredTable]:
        """Return the existing staging, raw and mart tables, keyed by layer and name."""
        return {key: table for key, table in self._declared().items() if table.exists()}

    def layers(self) -> list[str]:
        """List the layers in storage, including those created by admission, audits and streams."""
        return [
            name
            for name in Folder(self.spark, self.root).names()
            if not name.startswith("_")
        ]

    def superseded_folders(self) -> list[str]:
        """List the folders that are no longer referenced by any table."""
        return [
            folder
            for layer in self.layers()
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
            for folder in self.table(layer, name, StructType()).superseded_folders()
        ]

    def row_counts(self) -> DataFrame:
        """Return ``layer``, ``table_name`` and ``row_count`` for each existing table."""
        tables = self.tables()
        if not tables:
            raise FileNotFoundError(f"there is no warehouse at {self.root}")
        return union_all(
            table.read().agg(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
            )
            for (layer, name), table in tables.items()
        )

    def sql(self, query: str, **parameters) -> DataFrame:
        """Run SQL over views named ``<layer>_<table>``, binding ``:name`` markers to parameters."""
        for (layer, name), table in self.tables().items():
            table.read().createOrReplaceTempView(f"{layer}_{name}")
        return self.spark.sql(query, args=parameters)

    def _declared(self) -> dict[tuple[str, str], StoredTable]:
        return {
            **{("tmp", table.name): self.staging(table) for table in FACTS},
            **{("raw", table.name): self.raw(table) for table in TABLES},
            **{("mart", mart.name): self.mart(mart) for mart in MARTS},
        }
