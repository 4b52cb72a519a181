"""Reconcile the raw layer with the source and report which discrepancies the next load will fix.

An incremental load with a lookback window misses late-arriving rows, updates to rows outside the
window, and all deletes.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.defaults import LOOKBACK, NEXT_RUN
from ludomart.functions.cleaning import to_staging
from ludomart.functions.measures import zero_if_null, as_struct, total
from ludomart.functions.times import timestamp_literal, utc_date, utc_month, year_month
from ludomart.operators.joins import union_all
from ludomart.schemas import (
    FACTS,
    LOADED_AT,
    MONTH_COLUMN,
    PURCHASES,
    USERS_AND_FACTS,
    Table,
)
from ludomart.shop import ShopOrPath, Shop, open_shop


def compare_rows(
    table: Table, source: DataFrame, raw: DataFrame, how: str = "full"
) -> DataFrame:
    """Compare cleaned source rows with the latest raw rows by id.

    ``problem`` is 'missing' if the id is only in the source, 'deleted' if it is only in raw, 'stale' if
    a loaded column differs, and null if the rows match. ``event_at`` uses the source value when available.
    """
    source_values = F.col("source")
    raw_values = F.col("raw")
    joined_df = source.select("id", as_struct(table.values).alias("source")).join(
        raw.select("id", as_struct(table.values).alias("raw")), "id", how
    )
    problem = (
        F.when(raw_values.isNull(), "missing")
        .when(source_values.isNull(), "deleted")
        .when(source_values != raw_values, "stale")
    )
    return joined_df.select(
        F.lit(table.name).alias("table_name"),
        "id",
        problem.alias("problem"),
        F.coalesce(source_values[table.event_time], raw_values[table.event_time]).alias(
            "event_at"
        ),
    )


def _compare_table(shop: Shop, table: Table, how: str) -> DataFrame:
    return compare_rows(
        table, to_staging(shop.live(table), table), shop.current(table), how
    )


def reconcile_fact_rows(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Find missing, stale and deleted facts, and flag those an incremental load at ``run_time`` will fix.

    Missing and stale rows outside the lookback window need a backfill with an earlier ``since``. Loads
    never propagate deletes; use ``remove_deleted`` for those.
    """
    shop = open_shop(spark, data)
    is_fixable = (F.col("problem") != "deleted") & (
        F.col("event_at") >= timestamp_literal(run_time - LOOKBACK)
    )
    return (
        union_all(_compare_table(shop, table, "full") for table in FACTS)
        .filter(F.isnotnull("problem"))
        .withColumn("next_run_fixes", is_fixable)
    )


def _union_with_event_day(
    read_table: Callable[[Table], DataFrame], *columns: str | Column
) -> DataFrame:
    return union_all(
        read_table(table).select(
            F.lit(table.name).alias("table_name"),
            utc_date(table.event_time).alias("day"),
            *columns
        )
        for table in USERS_AND_FACTS
    )


def _count_raw_rows(shop: Shop) -> DataFrame:
    """Compute partial row and id counts in one scan and one shuffle, using grouping sets on day and id."""
    versions_df = _union_with_event_day(shop.history, "id", LOADED_AT).withColumn(
        "own_day", F.col("day")
    )
    grouped = versions_df.groupingSets(
        [["table_name", "day"], ["table_name", "id"]], "table_name", "day", "id"
    )
    return grouped.agg(
        F.count("*").alias("rows"), F.max_by("own_day", LOADED_AT).alias("latest")
    ).select(
        "table_name",
        F.col("latest").alias("day"),
        F.when(F.isnull("id"), F.col("rows")).alias("raw_rows"),
        F.when(F.isnotnull("id"), 1).alias("raw_ids"),
    )


def reconcile_row_counts(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Compare source row counts with raw row and distinct id counts, per table and month.

    Use this as a quick post-load check. ``raw_rows`` includes all versions and duplicates, while ``raw_ids``
    counts each id once, in the month of its latest version. Source deletes make ``difference`` negative.
    """
    shop = open_shop(spark, data)
    return (
        union_all(
            [
                _union_with_event_day(shop.live, F.lit(1).alias("source_rows")),
                _count_raw_rows(shop),
            ]
        )
        .groupBy("table_name", year_month("day").alias(MONTH_COLUMN))
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("source_rows", "raw_rows", "raw_ids")
            )
        )
        .withColumn("difference", F.col("source_rows") - F.col("raw_ids"))
    )


def reconcile_revenue(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Reconcile raw revenue with source revenue per month and currency, exact to the cent.

    ``source_revenue = raw_revenue + missing - deleted + corrections``. A purchase whose month or
    currency was corrected contributes to ``corrections`` in both the old and the new group.
    """
    shop = open_shop(spark, data)

    def select_sale_struct(df: DataFrame, side: str) -> DataFrame:
        sale = F.struct(
            "purchased_at",
            "currency",
            "price_paid",
            F.lit(side == "source").alias("in_source"),
        )
        return df.select("id", sale.alias(side))

    sales_df = (
        select_sale_struct(shop.live(PURCHASES), "source")
        .join(select_sale_struct(shop.current(PURCHASES), "raw"), "id", "full")
        .select(
            F.inline(F.array("source", "raw")),
            (F.isnotnull("source") & F.isnotnull("raw")).alias("in_both"),
        )
        .filter(F.isnotnull("in_source"))
    )
    price = F.col("price_paid")
    in_source = F.col("in_source")
    in_both = F.col("in_both")
    return sales_df.groupBy(
        utc_month("purchased_at").alias(MONTH_COLUMN), "currency"
    ).agg(
        total(F.when(in_source, price)).alias("source_revenue"),
        total(F.when(~in_source, price)).alias("raw_revenue"),
        total(F.when(in_source & ~in_both, price)).alias("missing"),
        total(F.when(~in_source & ~in_both, price)).alias("deleted"),
        total(F.when(in_both, F.when(in_source, price).otherwise(-price))).alias(
            "corrections"
        ),
    )


def lookback_tradeoff(
    spark: SparkSession,
    data: ShopOrPath,
    lookback_days: Sequence[int] = (1, 7, 14, 30, 90, 365),
    run_time: datetime = NEXT_RUN,
) -> DataFrame:
    """Count the rows a run would read, fix and leave incorrect, per fact table and lookback length.

    Use this to weigh the cost and benefit of a longer lookback before changing ``since``. Deleted rows
    are excluded because no lookback length fixes them.
    """
    shop = open_shop(spark, data)
    problem = F.col("problem")
    lookback_metrics = []
    for days in map(int, lookback_days):
        in_window = F.col("event_at") >= timestamp_literal(
            run_time - timedelta(days=days)
        )
        lookback_metrics.append(
            F.struct(
                F.lit(days).alias("lookback_days"),
                F.count_if(in_window).alias("rows_read"),
                F.count_if(in_window & (problem == "missing")).alias("missing_fixed"),
                F.count_if(in_window & (problem == "stale")).alias("stale_fixed"),
                F.count_if(~in_window & problem.isNotNull()).alias("still_wrong"),
            )
        )
    return union_all(
        _compare_table(shop, table, "left")
        .agg(F.array(*lookback_metrics).alias("outcomes"))
        .select(F.lit(table.name).alias("table_name"), F.inline("outcomes"))
        for table in FACTS
    )
