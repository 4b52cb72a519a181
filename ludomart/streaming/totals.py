"""Incremental aggregates. Each batch appends deltas to the stored totals without reprocessing history."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludomart.functions.measures import TOTAL_TYPE, any_of, empty_if_null
from ludomart.functions.times import utc_date
from ludomart.operators.months import append_and_merge
from ludomart.plans.admission import is_missing_required_field
from ludomart.plans.marts import with_game_attributes
from ludomart.schemas import (
    COUNT,
    DATE,
    TIMESTAMP,
    LOADED_AT,
    USER_GAME_KEY,
    PURCHASES,
    REQUESTS,
    REVIEWS,
    TEXT,
    USERS_AND_FACTS,
    schema_of,
)
from ludomart.shop import Shop
from ludomart.sources.stored import BatchId
from ludomart.streaming.runner import Feed, Landing, Stream
from ludomart.streaming.state import (
    deduplicate_stream,
    descending_time_key,
    build_version_changelog,
)

DAILY_REVENUE = schema_of(
    purchase_date=DATE,
    genre_name=TEXT,
    currency=TEXT,
    purchase_count=COUNT,
    revenue=TOTAL_TYPE,
)
GAME_RATINGS = schema_of(
    game_id=TEXT,
    voters=COUNT,
    points=COUNT,
    positive_votes=COUNT,
    last_review_at=TIMESTAMP,
)
REQUEST_COUNTS = schema_of(
    window_start=TIMESTAMP, target=TEXT, request_count=COUNT, incomplete_count=COUNT
)


def _build_aggregate_stream(
    shop: Shop,
    name: str,
    schema: StructType,
    changes_df: DataFrame,
    **agg_funcs: Callable
) -> Stream:
    """Build a stream that aggregates ``changes_df`` with ``agg_funcs``, grouped by the remaining schema columns.

    The first aggregate must be a count; a group is dropped when it reaches 0. Deltas appended since
    the last compaction are merged on read.
    """
    table = shop.warehouse.table("live", name, schema)
    group_cols, (count_col, *_) = [
        column for column in schema.names if column not in agg_funcs
    ], agg_funcs

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(group_cols)
            .agg(
                *(
                    agg_func(column).alias(column)
                    for column, agg_func in agg_funcs.items()
                )
            )
            .to(schema)
        )

    def merge_deltas(stored_df: DataFrame) -> DataFrame:
        return aggregate(stored_df).filter(F.col(count_col) > 0)

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        append_and_merge(table, aggregate(batch_df), batch_id, merge=merge_deltas)

    return Stream(
        name,
        shop.warehouse,
        changes_df,
        append_batch,
        lambda: merge_deltas(table.read()),
    )


def daily_revenue(shop: Shop, landing: Landing) -> Stream:
    """Maintain revenue per day, genre and currency, deduplicating purchases across overlapping loads.

    Genres come from the catalog as of stream startup. A correction retracts exactly the values previously added.
    """
    sales_df = with_game_attributes(
        landing.read(Feed(PURCHASES, raw=True)), shop, "genre_name"
    )
    sign = F.col("sign")
    payload = F.struct(
        utc_date("purchased_at").alias("purchase_date"),
        "genre_name",
        "currency",
        "price_paid",
    )
    changes_df = build_version_changelog(
        sales_df, ["id"], [descending_time_key(LOADED_AT)], payload
    ).withColumns({"purchase_count": sign, "revenue": sign * F.col("price_paid")})
    return _build_aggregate_stream(
        shop,
        "daily_revenue",
        DAILY_REVENUE,
        changes_df,
        purchase_count=F.sum,
        revenue=F.sum,
    )


def game_ratings(shop: Shop, landing: Landing) -> Stream:
    """Maintain each game's rating with one vote per user, taken from the latest version of their newest review."""
    sort_keys = [
        descending_time_key("created_at"),
        descending_time_key(LOADED_AT),
        F.col("id"),
    ]
    sign = F.col("sign")
    payload = F.struct(
        "game_id",
        "rating",
        "is_positive",
        F.unix_micros("created_at").alias("created_at"),
    )
    changes_df = build_version_changelog(
        landing.read(Feed(REVIEWS, raw=True)), USER_GAME_KEY, sort_keys, payload
    ).select(
        "game_id",
        sign.alias("voters"),
        (sign * F.col("rating")).alias("points"),
        F.when(F.col("is_positive") == 1, sign).otherwise(0).alias("positive_votes"),
        # A vote is never replaced by an older one, so this maximum never needs to be retracted.
        F.timestamp_micros("created_at").alias("last_review_at"),
    )
    sum_funcs = dict.fromkeys(("voters", "points", "positive_votes"), F.sum)
    votes_stream = _build_aggregate_stream(
        shop,
        "game_ratings",
        GAME_RATINGS,
        changes_df,
        **sum_funcs,
        last_review_at=F.max
    )

    def read_ratings() -> DataFrame:
        avg_rating = (F.col("points") / F.col("voters")).alias("avg_rating")
        return votes_stream.result().select(
            "game_id", "voters", avg_rating, "positive_votes", "last_review_at"
        )

    return replace(votes_stream, result=read_ratings)


def request_monitor(shop: Shop, landing: Landing) -> Stream:
    """Count insert requests, and those missing a required field, in one-hour windows sliding every 15 minutes."""
    is_incomplete = any_of(
        F.col("target").eqNullSafe(table.name) & is_missing_required_field(table.name)
        for table in USERS_AND_FACTS
    )
    requests_df = landing.read(Feed(REQUESTS)).select(
        "request_id",
        "received_at",
        empty_if_null("target").alias("target"),
        is_incomplete.cast("int").alias("incomplete"),
    )
    changes_df = deduplicate_stream(requests_df, "request_id").select(
        F.window("received_at", "1 hour", "15 minutes").start.alias("window_start"),
        "target",
        F.lit(1).alias("request_count"),
        F.col("incomplete").alias("incomplete_count"),
    )
    return _build_aggregate_stream(
        shop,
        "request_monitor",
        REQUEST_COUNTS,
        changes_df,
        request_count=F.sum,
        incomplete_count=F.sum,
    )
