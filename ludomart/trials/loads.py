"""Dry runs of the load job and its individual steps."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.audits.reconciliation import compare_rows
from ludomart.defaults import NEXT_RUN
from ludomart.functions.measures import zero_if_null, total
from ludomart.functions.times import timestamp_literal, utc_month
from ludomart.operators.joins import union_all
from ludomart.operators.versions import latest
from ludomart.plans.job import run_job
from ludomart.plans.load import Run, load_raw, load_table, log_progress
from ludomart.schemas import (
    DEVELOPERS,
    FACTS,
    GAMES,
    GENRES,
    LOADED_AT,
    MARTS,
    MONTH_COLUMN,
    PURCHASES,
    REVIEWS,
    SESSIONS,
    TABLES,
    USERS,
    USERS_AND_FACTS,
    Table,
)
from ludomart.shop import ShopOrPath, Shop, open_shop
from ludomart.trials.marts import read_stored_marts


def _load_and_read_latest(
    spark: SparkSession, data: ShopOrPath, table: Table, *run_times: datetime
) -> DataFrame:
    shop = open_shop(spark, data).sandbox(table)
    for run_time in run_times:
        load_table(shop, table, Run.at(run_time))
    return latest(shop.history(table))


def _is_loaded_at(run_time: datetime) -> Column:
    return F.col(LOADED_AT) == timestamp_literal(run_time)


def load_users(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Load a full user snapshot, excluding email and balance, and return the latest raw rows."""
    return _load_and_read_latest(spark, data, USERS, run_time)


def load_genres(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Load a full genre snapshot and return the latest raw rows."""
    return _load_and_read_latest(spark, data, GENRES, run_time)


def load_developers(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Load a full developer snapshot, filling missing countries and founding dates, and return the latest raw rows."""
    return _load_and_read_latest(spark, data, DEVELOPERS, run_time)


def load_games(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Return the latest raw games after two consecutive daily snapshots. The second supersedes the first."""
    return _load_and_read_latest(
        spark, data, GAMES, run_time - timedelta(days=1), run_time
    )


def load_purchases(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Load the last seven days of purchases through staging and return the latest raw rows."""
    return _load_and_read_latest(spark, data, PURCHASES, run_time)


def load_reviews(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Load the last seven days of reviews, excluding the review text, and return the latest raw rows."""
    return _load_and_read_latest(spark, data, REVIEWS, run_time)


def load_sessions(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Load the last seven days of sessions, updating those that have closed, and return the latest raw rows."""
    return _load_and_read_latest(spark, data, SESSIONS, run_time)


def run_raw_step(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Run the raw step and return per-table counts of appended rows, new ids and total ids after the load."""
    shop = open_shop(spark, data).sandbox(*TABLES)
    run_job(shop, "raw", run_time=run_time)
    return union_all(
        shop.history(table)
        .groupBy("id")
        .agg(
            F.count_if(_is_loaded_at(run_time)).alias("loaded"),
            F.bool_and(_is_loaded_at(run_time)).alias("new"),
        )
        .agg(
            F.lit(table.name).alias("table_name"),
            zero_if_null(F.sum("loaded")).alias("rows_loaded"),
            F.count_if("new").alias("new_ids"),
            F.count("*").alias("ids_after"),
        )
        for table in TABLES
    )


def run_all_steps(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Run the job with its defaults and return the row count and measure per mart, month, genre and country.

    The job loads the dimensions and the last seven days of facts, then rebuilds the marts. The measure
    is the sum of prices paid, ratings or minutes. It mixes currencies, so it is only a checksum.
    """
    shop = open_shop(spark, data).sandbox(*TABLES)
    run_job(shop, run_time=run_time)
    return (
        read_stored_marts(shop)
        .groupBy("mart", MONTH_COLUMN, "genre_name", "user_country")
        .agg(F.count("*").alias("row_count"), total("measure").alias("measure"))
    )


def create_layers_and_first_load(
    spark: SparkSession,
    data: ShopOrPath,
    since: str | datetime = datetime(2025, 1, 1, tzinfo=UTC),
    run_time: datetime = NEXT_RUN,
) -> DataFrame:
    """Create a new warehouse, run the initial load and return the row count of each table."""
    shop = open_shop(spark, data).sandbox()
    shop.warehouse.create()
    run_job(shop, "all", since, run_time)
    return shop.warehouse.row_counts()


class SimulatedFailure(Exception):
    """Raised to abort the first attempt when testing failure recovery."""


def interrupt_job_after_write(
    shop: Shop, layer: str, table: Table, run_time: datetime
) -> None:
    """Run the job one table at a time and abort it right after it writes ``table`` to ``layer``."""

    def fail_after_write(
        written_layer: str, written_table: str, row_count: int
    ) -> None:
        log_progress(written_layer, written_table, row_count)
        if (written_layer, written_table) == (layer, table.name):
            raise SimulatedFailure

    try:
        run_job(shop, run_time=run_time, progress=fail_after_write, workers=1)
    except SimulatedFailure:
        return
    raise ValueError(f"the job never writes {layer}.{table.name}")


def resume_stopped_run(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Test failure recovery by aborting the job after reviews are staged and then rerunning it.

    Returns, per table and month, the final number of ids in raw, how many of them this run loaded,
    and their measure total.
    """
    shop = open_shop(spark, data).sandbox(*TABLES)
    interrupt_job_after_write(shop, "tmp", REVIEWS, run_time)
    run_job(shop, run_time=run_time)
    marts_by_fact = {mart.fact.name: mart for mart in MARTS}

    def get_load_status(table: Table) -> DataFrame:
        month = utc_month(table.event_time).alias(MONTH_COLUMN)
        is_stored = F.lit(True).alias("is_held")
        is_reloaded = _is_loaded_at(run_time).alias("is_reloaded")
        if not (mart := marts_by_fact.get(table.name)):
            return shop.current(table).select(
                month, is_stored, is_reloaded, F.lit(0).alias("measure")
            )
        # Reuse the mart, which already has the latest version of each fact and lacks only the load timestamp.
        # Older raw versions cannot supersede this run's rows, so they can be filtered out before deduplicating.
        mart_df = (
            shop.warehouse.mart(mart)
            .read()
            .select(MONTH_COLUMN, is_stored, F.col(mart.measure).alias("measure"))
        )
        recent_df = latest(
            shop.history(table).filter(F.col(LOADED_AT) >= timestamp_literal(run_time))
        )
        return union_all([mart_df, recent_df.select(month, is_reloaded)])

    return union_all(
        get_load_status(table)
        .groupBy(F.lit(table.name).alias("table_name"), MONTH_COLUMN)
        .agg(
            F.count_if("is_held").alias("id_count"),
            F.count_if("is_reloaded").alias("reloaded"),
            total("measure").alias("measure"),
        )
        for table in USERS_AND_FACTS
    )


def backfill_history(
    spark: SparkSession,
    data: ShopOrPath,
    since: str | datetime = "2025-08-01",
    run_time: datetime = NEXT_RUN,
) -> DataFrame:
    """Backfill facts from ``since`` and count the added, corrected and unchanged rows per table and month.

    This repairs data left missing or stale by skipped runs and late updates. Each reloaded row is
    compared with the latest raw version of its id before the backfill.
    """
    run = Run.at(run_time, since)
    shop = open_shop(spark, data).sandbox(*FACTS)
    baseline_dfs = {table.name: shop.current(table) for table in FACTS}
    load_raw(shop, run, FACTS)
    mismatch_type = F.col("problem")
    return (
        union_all(
            compare_rows(
                table,
                shop.warehouse.staging(table).read(),
                baseline_dfs[table.name],
                "left",
            )
            for table in FACTS
        )
        .groupBy("table_name", utc_month("event_at").alias(MONTH_COLUMN))
        .agg(
            F.count_if(mismatch_type == "missing").alias("added"),
            F.count_if(mismatch_type == "stale").alias("corrected"),
            F.count_if(mismatch_type.isNull()).alias("unchanged"),
        )
    )
