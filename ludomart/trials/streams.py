"""Streaming trial runs that replay the shop's rows as incoming files, restarting the stream between deliveries."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.defaults import NEXT_SINCE
from ludomart.schemas import (
    CATALOG,
    DIMENSIONS,
    PURCHASES,
    REQUESTS,
    REVIEWS,
    SESSIONS,
    Table,
)
from ludomart.scratch import new_scratch_path, scratch_scope
from ludomart.session import run_concurrently
from ludomart.shop import ShopOrPath, Shop, open_shop
from ludomart.streaming import loads, play, totals
from ludomart.streaming.runner import Feed, Landing, Stream

NUM_DELIVERIES = 2


def _replay_stream(
    spark: SparkSession,
    data: ShopOrPath,
    define: Callable[[Shop, Landing], Stream],
    *feeds: Feed,
    static: tuple[Table, ...] = (),
    idle_starts: int = 0,
) -> DataFrame:
    """Replay all rows of ``feeds`` through a stream in a sandbox with ``static`` tables and return its result.

    Rows are hash-partitioned into deliveries, so they arrive out of order. The stream is stopped
    after each delivery and recreated for the next one using only its persisted state.
    Finally, it is restarted ``idle_starts`` more times with no new data.
    """
    shop = open_shop(spark, data)
    sandbox = shop.sandbox(*static)
    with scratch_scope(spark):
        landing = Landing(spark, new_scratch_path(spark, "landing"))
        for delivery_number in range(NUM_DELIVERIES + idle_starts):
            if delivery_number < NUM_DELIVERIES:
                run_concurrently(
                    spark,
                    partial(_write_delivery, shop, landing, delivery_number),
                    feeds,
                )
            stream = define(sandbox, landing)
            stream.catch_up()
    return stream.result()


def _write_delivery(shop: Shop, landing: Landing, number: int, feed: Feed) -> None:
    source_df = shop.history(feed.table) if feed.raw else shop.live(feed.table)
    hash_bucket = F.pmod(F.xxhash64(*source_df.columns), F.lit(NUM_DELIVERIES))
    source_df.filter(hash_bucket == number).write.mode("append").parquet(
        landing.path(feed)
    )


def stream_load_purchases(
    spark: SparkSession, data: ShopOrPath, since: str | datetime = NEXT_SINCE
) -> DataFrame:
    """Stream purchases into an empty raw table, restart once with no new data, and return the table."""
    return _replay_stream(
        spark,
        data,
        partial(loads.raw_load, table=PURCHASES, since=since),
        Feed(PURCHASES),
        idle_starts=1,
    )


def stream_sessions_mart(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Stream all session versions and return the live session mart."""
    return _replay_stream(
        spark, data, loads.sessions_mart, Feed(SESSIONS, raw=True), static=DIMENSIONS
    )


def stream_daily_revenue(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Stream all purchase versions and return revenue per day, genre and currency."""
    return _replay_stream(
        spark, data, totals.daily_revenue, Feed(PURCHASES, raw=True), static=CATALOG
    )


def stream_game_ratings(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Stream all review versions and return each game's rating, counting one vote per user."""
    return _replay_stream(spark, data, totals.game_ratings, Feed(REVIEWS, raw=True))


def stream_request_monitor(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Stream all requests and return total and incomplete counts per one-hour sliding window and target."""
    return _replay_stream(spark, data, totals.request_monitor, Feed(REQUESTS))


def stream_play_visits(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Stream all sessions and return each player's visits."""
    return _replay_stream(spark, data, play.play_visits, Feed(SESSIONS))


def stream_purchase_first_play(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Stream all purchases and sessions, joining each purchase to its buyer's sessions of that game within a day."""
    return _replay_stream(
        spark, data, play.first_plays, Feed(PURCHASES), Feed(SESSIONS)
    )
