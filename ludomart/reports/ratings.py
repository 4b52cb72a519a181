"""Reports on the review mart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludomart.plans.marts import read_mart, with_game_attributes
from ludomart.rules import HIGHEST_RATING, LOWEST_RATING
from ludomart.schemas import MONTH_COLUMN, REVIEW_MART
from ludomart.shop import ShopOrPath, open_shop

RATINGS = range(LOWEST_RATING, HIGHEST_RATING + 1)


def _rating_aggregates() -> list:
    return [
        F.count("*").alias("review_count"),
        F.avg("rating").alias("avg_rating"),
        F.avg((F.col("is_positive") == 1).cast("int")).alias("positive_share"),
    ]


def rating_by_game(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return the average rating, share of positive reviews and rating histogram for each reviewed game.

    The share is based on ``is_positive``, which can disagree with the rating. ``rating_counts`` has
    one element for each rating from 1 to 10, and shows whether a game's ratings are polarized.
    """
    shop = open_shop(spark, data)
    histogram = F.array(*(F.count_if(F.col("rating") == rating) for rating in RATINGS))
    game_ratings = (
        read_mart(shop, REVIEW_MART, "game_id", "rating", "is_positive")
        .groupBy("game_id")
        .agg(*_rating_aggregates(), histogram.alias("rating_counts"))
    )
    return with_game_attributes(game_ratings, shop, "game_title", "genre_name").select(
        "game_id",
        "game_title",
        "genre_name",
        "review_count",
        "avg_rating",
        "positive_share",
        "rating_counts",
    )


def rating_trend_by_genre(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return the monthly and cumulative average rating by genre and reviewer country.

    An edited review stays in the month it was created. The cumulative average is weighted by each
    month's review count.
    """
    group_columns = "genre_name", "user_country"
    cumulative_window = Window.partitionBy(*group_columns).orderBy(MONTH_COLUMN)
    return (
        read_mart(
            open_shop(spark, data),
            REVIEW_MART,
            *group_columns,
            MONTH_COLUMN,
            "rating",
            "is_positive"
        )
        .groupBy(*group_columns, MONTH_COLUMN)
        .agg(*_rating_aggregates(), F.sum("rating").alias("points"))
        .withColumn(
            "avg_rating_to_date",
            F.sum("points").over(cumulative_window)
            / F.sum("review_count").over(cumulative_window),
        )
        .drop("points")
    )
