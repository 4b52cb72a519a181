"""Top-N game recommendations for each buyer."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludomart.functions.measures import zero_if_null
from ludomart.functions.times import timestamp_literal
from ludomart.operators.joins import broadcast_if_small, lookup_join
from ludomart.operators.ranks import top_n_per_group
from ludomart.schemas import GAMES, USER_GAME_KEY, PURCHASES
from ludomart.scratch import materialize
from ludomart.shop import ShopOrPath, open_shop

# Pseudo-count of purchases that smooths each buyer's preferences toward the shop average.
PRIOR_PURCHASES = 4
# Pseudo-count added to each game's sales so that unsold games can still be recommended.
PRIOR_SALES = 0.25
# Catch-all category containing the games of every genre.
ALL_GAMES = "all"


def _rank_games_by_category(games: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank games by sales within each category (``shelf``): their genre and ``ALL_GAMES``.

    Inactive games have a null ``rank``. ``genre_share`` and ``shop_share`` are the game's shares of genre
    and shop-wide sales. The windows run over catalog rows only.
    """
    smoothed_sales = zero_if_null("count") + PRIOR_SALES
    category_window = Window.partitionBy("shelf")
    rank = F.row_number().over(
        category_window.orderBy(F.desc("is_active"), smoothed_sales.desc(), "game_id")
    )
    return (
        games.join(purchases.groupBy("game_id").count(), "game_id", "left")
        .withColumn(
            "shelf",
            F.explode(F.array(F.col("genre_id").cast("string"), F.lit(ALL_GAMES))),
        )
        .withColumn(
            "share", smoothed_sales / F.sum(smoothed_sales).over(category_window)
        )
        .select(
            "shelf",
            F.when(F.col("is_active"), rank).alias("rank"),
            "game_id",
            F.when(F.col("shelf") != ALL_GAMES, F.col("share"))
            .otherwise(0)
            .alias("genre_share"),
            F.min("share").over(Window.partitionBy("game_id")).alias("shop_share"),
        )
    )


def _generate_candidates(
    ranked_games: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return the ``owned`` game count and the ranks of the top ``count`` unowned games per buyer and category.

    The collected rank lists are bounded by the catalog size, regardless of a user's purchase count.
    """
    owned_count = F.col("owned")
    unowned_ranks = F.array_except(
        F.sequence(F.lit(1), (owned_count + count).cast("int")), "ranks"
    )
    return (
        lookup_join(purchases.distinct(), ranked_games, "game_id")
        # All downstream steps group by user, so repartitioning here avoids shuffling the much larger candidate set.
        .repartition("user_id")
        .groupBy("user_id", F.coalesce("shelf", F.lit(ALL_GAMES)).alias("shelf"))
        .agg(
            F.count("shop_share").alias("owned"), F.collect_list("rank").alias("ranks")
        )
        .select(
            "user_id",
            "shelf",
            owned_count,
            F.explode(F.slice(unowned_ranks, 1, count)).alias("rank"),
        )
    )


def recommend_games(
    spark: SparkSession,
    data: ShopOrPath,
    cutoff: str | datetime = datetime(2025, 11, 1, tzinfo=UTC),
    count: int = 10,
) -> DataFrame:
    """Recommend the active, unowned games that each buyer is most likely to purchase next.

    The model assumes a buyer picks a genre by preference, smoothed toward the shop average, and then a game
    in proportion to its sales. Only best sellers in the buyer's genres or the whole shop can rank highest,
    so scoring the top ``count`` unowned games in each of those categories gives the exact top N.
    """
    shop = open_shop(spark, data)
    purchases = (
        shop.live(PURCHASES)
        .filter(F.col("purchased_at") < timestamp_literal(cutoff))
        .select(*USER_GAME_KEY)
    )
    games = shop.live(GAMES).withColumnRenamed("id", "game_id")
    ranked_games = broadcast_if_small(
        materialize(_rank_games_by_category(games, purchases))
    )
    score = F.col("owned") * F.col("genre_share") + PRIOR_PURCHASES * F.col(
        "shop_share"
    )
    candidates = (
        _generate_candidates(ranked_games, purchases, count)
        .join(ranked_games, ["shelf", "rank"])
        .groupBy(*USER_GAME_KEY)
        .agg(F.max(score).alias("score"))
    )
    recommendations = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), F.asc("game_id")], count
    )
    return recommendations.select("user_id", "position", "game_id", "score")
