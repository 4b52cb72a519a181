"""Admission dry runs. Single-table runs return one row per request, with only the ID and status if rejected."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.defaults import NEXT_RUN
from ludomart.functions.measures import total
from ludomart.functions.times import timestamp_literal
from ludomart.operators.joins import union_all
from ludomart.plans.admission import ACCEPTED, admit
from ludomart.plans.job import run_job
from ludomart.schemas import (
    DEVELOPERS,
    FACTS,
    GAMES,
    LOADED_AT,
    MARTS,
    PURCHASES,
    REVIEWS,
    SESSIONS,
    TABLES,
    USERS,
    USERS_AND_FACTS,
    Table,
)
from ludomart.session import run_concurrently
from ludomart.shop import ShopOrPath, Shop, open_shop


def _run_admission(spark: SparkSession, data: ShopOrPath, table: Table) -> DataFrame:
    shop = open_shop(spark, data).sandbox()
    is_accepted = F.col("status") == ACCEPTED
    return admit(shop, table).select(
        "request_id",
        "status",
        *(
            F.when(is_accepted, F.col(name)).alias(name)
            for name in table.schema.names
            if name != "id"
        ),
    )


def admit_purchases(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Validate purchase inserts: a parseable price, a discount of 0 to 100, and uniqueness per user and game."""
    return _run_admission(spark, data, PURCHASES)


def admit_reviews(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Validate review inserts: a rating of 1 to 10 and uniqueness per user and game."""
    return _run_admission(spark, data, REVIEWS)


def admit_sessions(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Validate session inserts, which must end after they start, and compute their duration in minutes."""
    return _run_admission(spark, data, SESSIONS)


def admit_users(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Validate user inserts against the unique constraints on username and email. The output omits email."""
    return _run_admission(spark, data, USERS).drop("email")


def admit_developers(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Validate developer inserts: a name, a country code of at most two characters, and a valid founding date."""
    return _run_admission(spark, data, DEVELOPERS)


def admit_games(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Validate game inserts: a title, a parseable price, and valid developer and genre foreign keys."""
    return _run_admission(spark, data, GAMES)


def admit_then_load(
    spark: SparkSession,
    data: ShopOrPath,
    first_before: str | datetime = NEXT_RUN + timedelta(hours=5, minutes=30),
    run_time: datetime = NEXT_RUN + timedelta(days=1),
) -> DataFrame:
    """Admit a day's user and fact inserts in two passes, then run the next load through to the marts.

    The first pass handles requests received before ``first_before``, and the second handles the rest.
    Returns per-table counts of accepted, quarantined and duplicate requests and of loaded rows, plus the
    mart's row count and measure total. For users, ``row_count`` is the number of distinct ids in raw.
    """
    shop = open_shop(spark, data).sandbox(*TABLES)
    for cutoff in (first_before, None):
        admit(shop, USERS, cutoff)
        run_concurrently(spark, partial(admit, shop, received_before=cutoff), FACTS)
    run_job(shop, run_time=run_time)
    count_cols = "accepted", "quarantined", "duplicates", "rows_loaded", "row_count"
    return union_all(
        _get_row_lineage(shop, table, run_time).agg(
            F.lit(table.name).alias("table_name"),
            *(F.count_if(name).alias(name) for name in count_cols),
            total("measure").alias("measure"),
        )
        for table in USERS_AND_FACTS
    )


def _get_row_lineage(shop: Shop, table: Table, run_time: datetime) -> DataFrame:
    """Return one row per record stored for a table by the admission, load and mart steps, flagged by step."""
    warehouse, true_lit = shop.warehouse, F.lit(True)
    if mart := next((mart for mart in MARTS if mart.fact == table), None):
        final_df = (
            warehouse.mart(mart).read().withColumn("measure", F.col(mart.measure))
        )
    else:
        final_df = (
            shop.history(table).select("id").distinct().withColumn("measure", F.lit(0))
        )
    is_duplicate = (F.col("status") == "duplicate").alias("duplicates")
    return union_all(
        [
            warehouse.accepted(table).read().select(true_lit.alias("accepted")),
            warehouse.quarantine(table)
            .read()
            .select(true_lit.alias("quarantined"), is_duplicate),
            shop.history(table).select(
                (F.col(LOADED_AT) == timestamp_literal(run_time)).alias("rows_loaded")
            ),
            final_df.select(true_lit.alias("row_count"), "measure"),
        ]
    )
