"""Clean source rows and conform them to the warehouse staging schema."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.schemas import FLAG, Table

# Default values that replace source nulls in the warehouse.
NULL_DEFAULTS = {"country": "", "founded_at": date(1970, 1, 1), "duration_min": 0}


def to_staging(source_df: DataFrame, table: Table) -> DataFrame:
    """Select the loaded columns, fill nulls with their defaults and cast to the staging schema."""
    filled_columns = {
        name: F.coalesce(name, F.lit(value))
        for name, value in NULL_DEFAULTS.items()
        if name in table.values
    }
    flag_columns = {
        field.name: F.col(field.name).cast(FLAG)
        for field in table.staging_schema
        if field.dataType == FLAG
    }
    return source_df.withColumns(filled_columns | flag_columns).to(table.staging_schema)
