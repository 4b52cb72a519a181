"""Trial runs of the maintenance jobs that rewrite raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions.measures import zero_if_null
from ludomart.functions.times import utc_month
from ludomart.operators.joins import union_all
from ludomart.operators.versions import version_summary
from ludomart.plans.maintenance import compact, remove_deleted
from ludomart.schemas import MONTH_COLUMN, SESSIONS, USERS_AND_FACTS, Table
from ludomart.session import run_concurrently
from ludomart.shop import ShopOrPath, open_shop


def compact_raw_sessions(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Compact the raw sessions table and return each session with the number of older versions and duplicates dropped."""
    shop = open_shop(spark, data).sandbox(SESSIONS)
    dropped_counts_df = (
        shop.history(SESSIONS)
        .groupBy("id")
        .agg((F.count("*") - 1).alias("dropped_rows"))
    )
    compact(shop, SESSIONS)
    return shop.history(SESSIONS).join(dropped_counts_df, "id")


def propagate_deletes(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Apply source deletes to the raw layer and count the removed and remaining ids and rows per table and month."""
    shop = open_shop(spark, data).sandbox(*USERS_AND_FACTS)

    def delete_and_summarize(table: Table) -> DataFrame:
        removed_df = remove_deleted(shop, table).withColumnRenamed(
            "versions", "removed"
        )
        remaining_df = version_summary(
            shop.history(table), table.event_time
        ).withColumnRenamed("versions", "left")
        return union_all([removed_df, remaining_df]).withColumn(
            "table_name", F.lit(table.name)
        )

    return (
        union_all(run_concurrently(spark, delete_and_summarize, USERS_AND_FACTS))
        .groupBy("table_name", utc_month("event_at").alias(MONTH_COLUMN))
        .agg(
            F.count("removed").alias("ids_removed"),
            zero_if_null(F.sum("removed")).alias("rows_removed"),
            F.count("left").alias("ids_left"),
            zero_if_null(F.sum("left")).alias("rows_left"),
        )
    )
