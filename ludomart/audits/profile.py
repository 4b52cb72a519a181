"""Column profiling to detect blank defaults and skewed keys before they affect a job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ludomart.operators.joins import union_all
from ludomart.schemas import TIMESTAMP, USERS_AND_FACTS
from ludomart.shop import ShopOrPath, open_shop


def _as_text(field: StructField) -> Column:
    value = (
        F.unix_micros(field.name) if field.dataType == TIMESTAMP else F.col(field.name)
    )
    return value.cast("string")


def profile_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per column in ``schema`` with its null, blank, distinct and most frequent value counts.

    All columns are profiled in one pass, and frequent values are partially aggregated before the shuffle.
    """
    value, count = F.col("value"), F.col("count")
    unpivoted_df = rows.select(
        F.posexplode(F.array(*map(_as_text, schema))).alias("position", "value")
    )
    # Placeholder rows with no count keep every column in the result, even for an empty table.
    positions_df = rows.sparkSession.tvf.explode(F.lit(list(range(len(schema))))).toDF(
        "position"
    )
    return (
        union_all([unpivoted_df.groupBy("position", "value").count(), positions_df])
        .groupBy("position")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.sum(F.when(value == "", count)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), count)).alias("top_count"),
        )
        .select(F.lit(schema.names)[F.col("position")].alias("column_name"), "*")
        .drop("position")
        .fillna(0)
    )


def profile_raw_columns(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Profile every loaded column of the current users and facts in the raw layer.

    All counts are exact. A high ``top_count`` relative to ``row_count`` indicates a hot key.
    """
    shop = open_shop(spark, data)
    return union_all(
        profile_columns(shop.current(table), table.staging_schema).select(
            F.lit(f"raw_{table.name}").alias("table_name"), "*"
        )
        for table in USERS_AND_FACTS
    )
