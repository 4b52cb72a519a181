"""Dry runs that build, update and read the marts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.defaults import NEXT_RUN
from ludomart.functions.measures import TOTAL_TYPE, total
from ludomart.functions.times import month_key, parse_day
from ludomart.operators.joins import union_all
from ludomart.plans.job import run_job
from ludomart.plans.load import Run, load_table
from ludomart.plans.marts import build_mart, read_mart_date_range
from ludomart.plans.updates import refresh_mart, restate_mart
from ludomart.schemas import (
    DIMENSIONS,
    MARTS,
    MONTH_COLUMN,
    PURCHASES,
    REVIEW_MART,
    SALES_MART,
    SESSION_MART,
    TABLES,
    USERS,
    Mart,
)
from ludomart.shop import ShopOrPath, Shop, open_shop


def read_stored_marts(shop: Shop) -> DataFrame:
    """Union the columns shared by all marts, adding the ``mart`` name and its ``measure``."""
    return union_all(
        shop.warehouse.mart(mart)
        .read()
        .select(
            F.lit(mart.name).alias("mart"),
            MONTH_COLUMN,
            "user_id",
            "user_country",
            "game_id",
            "genre_name",
            F.col(mart.measure).cast(TOTAL_TYPE).alias("measure"),
        )
        for mart in MARTS
    )


def _create_sandbox_with_mart(
    spark: SparkSession, data: ShopOrPath, mart: Mart, run_time: datetime
) -> Shop:
    shop = open_shop(spark, data).sandbox(*DIMENSIONS, mart.fact)
    build_mart(shop, mart, run_time)
    return shop


def mart_purchases(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Build and return the sales mart: purchases enriched with user country and game attributes."""
    return (
        _create_sandbox_with_mart(spark, data, SALES_MART, run_time)
        .warehouse.mart(SALES_MART)
        .read()
    )


def mart_reviews(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Build and return the review mart: ratings enriched with user country, game title and genre."""
    return (
        _create_sandbox_with_mart(spark, data, REVIEW_MART, run_time)
        .warehouse.mart(REVIEW_MART)
        .read()
        .drop(MONTH_COLUMN)
    )


def mart_sessions(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Build and return the session mart: sessions enriched with user country, game title and genre."""
    return (
        _create_sandbox_with_mart(spark, data, SESSION_MART, run_time)
        .warehouse.mart(SESSION_MART)
        .read()
    )


def run_mart_step(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Run the mart step and return row, user, game and blank-value counts and the measure per mart and month."""
    shop = open_shop(spark, data).sandbox(*TABLES)
    run_job(shop, "mart", run_time=run_time)
    return (
        read_stored_marts(shop)
        .groupBy("mart", MONTH_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_distinct("game_id").alias("game_count"),
            F.count_if(F.col("user_country") == "").alias("blank_countries"),
            F.count_if(F.col("genre_name") == "").alias("blank_genres"),
            total("measure").alias("measure"),
        )
    )


def refresh_mart_months(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Merge a load into the sales mart and return totals by month and currency, flagging rewritten months.

    The totals match a full rebuild, but only partitions with added or removed rows are rewritten.
    """
    shop = _create_sandbox_with_mart(spark, data, SALES_MART, run_time)
    load_table(shop, PURCHASES, Run.at(run_time))
    rewritten_months = refresh_mart(
        shop, SALES_MART, loaded_since=run_time, built_at=run_time
    )
    return (
        shop.warehouse.mart(SALES_MART)
        .read()
        .groupBy(MONTH_COLUMN, "currency")
        .agg(F.count("*").alias("purchase_count"), total("price_paid").alias("revenue"))
        .withColumn("rewritten", F.col(MONTH_COLUMN).isin(list(rewritten_months)))
    )


def restate_mart_countries(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Apply a new user snapshot to the session mart and return the rows whose country changed.

    Marts store a user's current country (SCD Type 1), so a change updates all of their historical sessions.
    """
    shop = _create_sandbox_with_mart(spark, data, SESSION_MART, run_time)
    load_table(shop, USERS, Run.at(run_time))
    return restate_mart(shop, SESSION_MART, run_time, ["user_country"]).select(
        "id",
        MONTH_COLUMN,
        "user_id",
        "duration_min",
        F.col("old.user_country").alias("old_country"),
        F.col("user_country").alias("new_country"),
    )


def read_mart_month_range(
    spark: SparkSession,
    data: ShopOrPath,
    first_day: str | date = date(2025, 6, 15),
    last_day: str | date = date(2025, 8, 10),
    run_time: datetime = NEXT_RUN,
) -> DataFrame:
    """Return session counts and minutes per day and country, pruning month partitions outside the date range."""
    date_range = parse_day(first_day), parse_day(last_day)
    return (
        read_mart_date_range(
            _create_sandbox_with_mart(spark, data, SESSION_MART, run_time),
            SESSION_MART,
            *date_range
        )
        .groupBy(
            "session_date", "user_country", month_key("session_date").alias("month_key")
        )
        .agg(
            F.count("*").alias("session_count"), F.sum("duration_min").alias("minutes")
        )
    )
