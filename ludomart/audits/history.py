"""Audit past load runs and user changes using the raw layer's version history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludomart.defaults import LOOKBACK
from ludomart.functions.measures import zero_if_null, as_struct
from ludomart.functions.times import (
    DAY,
    HOUR,
    micros_between,
    add_micros,
    time_bucket,
    utc_date,
    utc_month,
)
from ludomart.operators.joins import lookup_join, union_all
from ludomart.operators.versions import (
    latest_as_of,
    load_timestamps,
    build_validity_periods,
)
from ludomart.plans.marts import with_user_country, with_game_attributes
from ludomart.schemas import (
    FACTS,
    LOADED_AT,
    MONTH_COLUMN,
    REVIEWS,
    USERS,
    USERS_AND_FACTS,
    Table,
)
from ludomart.scratch import materialize
from ludomart.shop import ShopOrPath, Shop, open_shop


def _summarize_load_runs(shop: Shop, table: Table) -> DataFrame:
    # Deduplicate first so that each id's window partition has at most one row per run.
    versions_df = (
        shop.history(table)
        .groupBy("id", LOADED_AT, *table.values)
        .agg(F.count("*").alias("rows"))
    )
    previous_values = F.lag(as_struct(table.values)).over(
        Window.partitionBy("id").orderBy(LOADED_AT)
    )
    changed = F.col("changed")
    return (
        versions_df.withColumn("changed", as_struct(table.values) != previous_values)
        .groupBy(
            F.lit(table.name).alias("table_name"), F.col(LOADED_AT).alias("loaded_at")
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.col("rows") - 1).alias("copies"),
            F.count_if(changed.isNull()).alias("new_ids"),
            F.count_if(changed).alias("changed_ids"),
            F.count_if(~changed).alias("unchanged_ids"),
        )
    )


def load_run_history(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Count duplicate rows and new, changed and unchanged ids per table and load run.

    Duplicates indicate a run that was appended twice; unchanged ids come from overlapping load windows.
    Each id is compared with its version from the most recent earlier run that loaded it.
    """
    shop = open_shop(spark, data)
    return union_all(_summarize_load_runs(shop, table) for table in USERS_AND_FACTS)


def load_coverage_gaps(
    spark: SparkSession, data: ShopOrPath, lookback_days: int = LOOKBACK.days
) -> DataFrame:
    """Find intervals between runs that no lookback window covered, with source and missing fact counts.

    A gap occurs when runs are skipped for longer than the lookback window. Backfilling from the
    earliest ``gap_start`` recovers the ``lost_rows``.
    """
    shop = open_shop(spark, data)
    runs_df = load_timestamps(
        union_all(shop.history(table).select(LOADED_AT) for table in FACTS)
    )
    next_window_start = add_micros("next_stamp", -lookback_days * DAY)
    gaps_df = materialize(
        runs_df.select(
            F.col(LOADED_AT).alias("gap_start"), next_window_start.alias("gap_end")
        ).filter(F.col("gap_end") > F.col("gap_start"))
    )
    # Explode gaps into daily buckets to turn the range join with facts into an equi-join.
    gap_days_df = gaps_df.withColumn(
        "day",
        F.explode(
            F.sequence(time_bucket("gap_start", DAY), time_bucket("gap_end", DAY))
        ),
    )

    def count_gap_rows(table: Table) -> DataFrame:
        event_at = F.col(table.event_time)
        loaded_ids_df = (
            shop.history(table)
            .select("id")
            .distinct()
            .withColumn("loaded", F.lit(True))
        )
        return (
            shop.live(table)
            .withColumn("day", time_bucket(event_at, DAY))
            .join(gap_days_df, "day")
            .filter((event_at > F.col("gap_start")) & (event_at < F.col("gap_end")))
            .join(loaded_ids_df, "id", "left")
            .groupBy(F.lit(table.name).alias("table_name"), "gap_start", "gap_end")
            .agg(
                F.count("*").alias("source_rows"),
                F.count_if(F.isnull("loaded")).alias("lost_rows"),
            )
        )

    table_gaps_df = gaps_df.withColumn(
        "table_name", F.explode(F.lit([table.name for table in FACTS]))
    )
    return (
        union_all([table_gaps_df, *map(count_gap_rows, FACTS)])
        .groupBy("table_name", "gap_start", "gap_end")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("source_rows", "lost_rows")
            )
        )
    )


def load_latency(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Compute the latency in hours from event time to first load, per fact table and month.

    This measures how far reports lag behind the source. Each fact uses the event time from its first load.
    """
    shop = open_shop(spark, data)
    latency_hours = micros_between("event_at", "first_loaded_at") / HOUR
    return union_all(
        shop.history(table)
        .groupBy("id")
        .agg(
            F.min_by(table.event_time, LOADED_AT).alias("event_at"),
            F.min(LOADED_AT).alias("first_loaded_at"),
        )
        .groupBy(
            F.lit(table.name).alias("table_name"),
            utc_month("event_at").alias(MONTH_COLUMN),
        )
        .agg(
            F.count("*").alias("id_count"),
            F.avg(latency_hours).alias("avg_hours"),
            F.max(latency_hours).alias("max_hours"),
        )
        for table in FACTS
    )


def user_snapshot_changes(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Build a change feed from full user snapshots: inserts, deletes, and username or country updates.

    Each row is the after image for its own snapshot and the before image for the next, so a single
    aggregation both pairs the images and removes duplicates.
    """
    versions_df = open_shop(spark, data).history(USERS)
    non_initial_loaded_at = F.when(F.isnotnull("previous_stamp"), F.col(LOADED_AT))
    image_tags = F.array(
        F.struct(non_initial_loaded_at.alias("loaded_at"), F.lit(True).alias("is_new")),
        F.struct(F.col("next_stamp").alias("loaded_at"), F.lit(False).alias("is_new")),
    )
    account = as_struct(["username", "country"])
    old = F.col("old")
    new = F.col("new")
    is_new = F.col("is_new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    return (
        lookup_join(versions_df, load_timestamps(versions_df), LOADED_AT)
        .select("id", "username", "country", F.inline(image_tags))
        .filter(F.isnotnull("loaded_at"))
        .groupBy("loaded_at", "id")
        .agg(
            F.max(F.when(~is_new, account)).alias("old"),
            F.max(F.when(is_new, account)).alias("new"),
        )
        .select(
            "loaded_at",
            "id",
            change_type.alias("change"),
            old.username.alias("old_username"),
            new.username.alias("new_username"),
            old.country.alias("old_country"),
            new.country.alias("new_country"),
        )
        .filter(F.isnotnull("change"))
    )


def user_country_history(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Build each user's SCD Type 2 country history, merging consecutive snapshots with the same country.

    Periods are bounded by load timestamps, since snapshots cannot date a change more precisely. The
    current period has a null ``valid_to``, and returning to a previous country starts a new period.
    """
    return build_validity_periods(open_shop(spark, data).history(USERS), "country")


def reviews_mart_as_of(
    spark: SparkSession,
    data: ShopOrPath,
    as_of: str | datetime = datetime(2025, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Reconstruct the review mart from raw reviews and users at ``as_of``, to explain a past report.

    Genres use current values because the catalog may not have a history.
    """
    shop = open_shop(spark, data)
    reviews_df = with_user_country(
        latest_as_of(shop.history(REVIEWS), as_of),
        latest_as_of(shop.history(USERS), as_of),
    )
    return with_game_attributes(reviews_df, shop, "genre_name").select(
        "id",
        utc_date("created_at").alias("review_date"),
        "game_id",
        "genre_name",
        "user_id",
        "user_country",
        "rating",
        "is_positive",
        LOADED_AT,
    )
