"""Approximate reports using bounded-size sketches, which merge map-side before the shuffle regardless of skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ludomart.functions.times import utc_date, utc_month, year_month
from ludomart.operators.joins import broadcast_if_small
from ludomart.plans.marts import with_game_attributes
from ludomart.schemas import (
    DATE,
    GAMES,
    GENRES,
    MONTH_COLUMN,
    SESSIONS,
    TEXT,
    schema_of,
)
from ludomart.scratch import materialize
from ludomart.shop import ShopOrPath, Shop, open_shop
from ludomart.sources.stored import StoredTable
from ludomart.sources.warehouse import Warehouse

# A distinct-count sketch has 2**14 registers, which gives a standard error below 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Number of counters in a frequent-items sketch. The count error is below 0.04% of the rows.
MAX_TRACKED_KEYS = 10_000
# Minimum estimated share of a month's sessions for a key to be reported. It leaves a margin for error
# on both sides: keys below 0.1% must never be reported, and keys at or above 0.2% always must be.
HEAVY_HITTER_THRESHOLD = 0.0015


def player_sketches_table(warehouse: Warehouse) -> StoredTable:
    """Return the table that stores one HyperLogLog sketch of players per day and genre."""
    return warehouse.table(
        "summary",
        "daily_players",
        schema_of(day=DATE, genre_name=TEXT, players=BinaryType()),
    )


def store_player_sketches(shop: Shop, table: StoredTable) -> None:
    """Rebuild the player sketches from all raw sessions. Sketches ignore duplicates, so no deduplication is needed."""
    table.replace(
        with_game_attributes(shop.history(SESSIONS), shop, "genre_name")
        .groupBy(utc_date("started_at").alias("day"), "genre_name")
        .agg(F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("players"))
    )


def approx_active_players(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Estimate distinct players per genre, for each month and overall ('all'), by merging stored daily sketches.

    Daily distinct counts are not additive, because a player can be active on several days. Sketches can be
    merged over any period, with an error of about 1%.
    """
    shop = open_shop(spark, data)
    sketch_table = player_sketches_table(shop.warehouse or shop.sandbox().warehouse)
    store_player_sketches(shop, sketch_table)
    return (
        sketch_table.read()
        .withColumn("period", F.explode(F.array(year_month("day"), F.lit("all"))))
        .groupBy("genre_name", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"))
    )


def approx_genre_overlap(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Estimate the number of players in the union and intersection of each pair of played genres.

    Sessions are aggregated into one theta sketch per genre, so only the sketches are joined pairwise.
    """
    shop = open_shop(spark, data)
    genres = shop.live(GENRES).select(F.col("id").alias("genre_id"))
    games = (
        shop.live(GAMES)
        .select(F.col("id").alias("game_id"), "genre_id")
        .join(genres, "genre_id", "left_semi")
    )
    sketches = materialize(
        shop.live(SESSIONS)
        .join(broadcast_if_small(games), "game_id")
        .groupBy("genre_id")
        .agg(F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("players"))
    )
    pairs = (
        sketches.agg(F.collect_list("genre_id").alias("genres"))
        .withColumn("genre_id_a", F.explode("genres"))
        .select("genre_id_a", F.explode("genres").alias("genre_id_b"))
        .filter(F.col("genre_id_a") < F.col("genre_id_b"))
        .join(sketches.toDF("genre_id_a", "players_a"), "genre_id_a")
        .join(sketches.toDF("genre_id_b", "players_b"), "genre_id_b")
    )
    union_count = F.theta_sketch_estimate(
        F.theta_union("players_a", "players_b", SKETCH_BITS)
    )
    intersection_count = F.least(
        F.theta_sketch_estimate(F.theta_intersection("players_a", "players_b")),
        union_count,
    )
    return pairs.select(
        "genre_id_a",
        "genre_id_b",
        union_count.alias("either_players"),
        intersection_count.alias("shared_players"),
    )


def approx_heavy_keys(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Find each month's heavy hitters: games and accounts with a disproportionate share of its sessions.

    Every key with at least 0.2% of the sessions is listed, and none with less than 0.1%.
    These keys cause join skew, and the accounts are likely to be shared or automated.
    """
    key_columns = {"game": "game_id", "user": "user_id"}
    # The first argument, k, covers every key that can reach the threshold, even if all counts are overestimated.
    top_k_args = F.lit(round(2 / HEAVY_HITTER_THRESHOLD)), F.lit(MAX_TRACKED_KEYS)
    top_k_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.call_function("approx_top_k", F.col(key), *top_k_args).alias("keys"),
        )
        for kind, key in key_columns.items()
    ]
    return (
        open_shop(spark, data)
        .live(SESSIONS)
        .groupBy(utc_month("started_at").alias(MONTH_COLUMN))
        .agg(
            F.count("*").alias("month_sessions"), F.array(*top_k_structs).alias("kinds")
        )
        .select(MONTH_COLUMN, F.inline("kinds"), "month_sessions")
        .select(
            MONTH_COLUMN,
            "kind",
            F.inline("keys").alias("key_id", "sessions"),
            "month_sessions",
        )
        .filter(F.col("sessions") >= HEAVY_HITTER_THRESHOLD * F.col("month_sessions"))
    )


def approx_session_quantiles(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of closed sessions in minutes, by genre and month.

    The mean is distorted by a few sessions left running for weeks. Each estimate is an observed duration
    with a rank error of at most 0.01% of the group's session count.
    """
    shop = open_shop(spark, data)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    closed_sessions = shop.live(SESSIONS).dropna(subset=["ended_at", "duration_min"])
    percentiles = F.percentile_approx(
        "duration_min", list(quantiles.values()), QUANTILE_ACCURACY
    )
    estimates = [percentiles[index].alias(name) for index, name in enumerate(quantiles)]
    return (
        with_game_attributes(closed_sessions, shop, "genre_name")
        .groupBy("genre_name", utc_month("started_at").alias(MONTH_COLUMN))
        .agg(F.count("*").alias("session_count"), *estimates)
    )
