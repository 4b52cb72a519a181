"""Daily purchase forecasts by genre."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions.measures import zero_if_null
from ludomart.functions.times import timestamp_literal, parse_day, utc_date
from ludomart.models import linear
from ludomart.plans.marts import with_game_attributes
from ludomart.schemas import PURCHASES
from ludomart.scratch import materialize
from ludomart.shop import ShopOrPath, open_shop

# Half-life of the exponential decay weights, in days.
HALF_LIFE = 28
# Approximate number of days over which the trend saturates into the past and the future, respectively.
TREND_DAYS = 365
DAMPING_DAYS = 28
# Pseudo-count of purchases that smooths recent genre shares toward their all-time shares.
PRIOR_PURCHASES = 3000
# A day is a sale day if its mean discount exceeds the daily median by more than this many percentage points.
SALE_MARGIN = 12


def _weight() -> Column:
    return F.pow(F.lit(0.5), F.col("age") / HALF_LIFE)


def _genre_shares(genre_sales: DataFrame) -> DataFrame:
    """Estimate each genre's smoothed ``share`` of purchases. Higher sales volume gives recent days more weight."""
    totals = F.sum(F.col("purchases") * _weight()).alias("recent"), F.sum(
        "purchases"
    ).alias("ever")
    recent_total, all_time_total = map(F.lit, genre_sales.agg(*totals).first())
    share = (F.col("recent") + PRIOR_PURCHASES * F.col("ever") / all_time_total) / (
        recent_total + PRIOR_PURCHASES
    )
    return genre_sales.groupBy("genre_name").agg(*totals).withColumn("share", share)


def _forecast_shop_volume(genre_sales: DataFrame) -> Column:
    """Return the expected shop-wide purchases as an expression of a day's ``age`` and ``on_sale``."""
    age = F.col("age")
    daily_sales = genre_sales.groupBy("age").agg(
        F.sum("purchases").alias("purchases"), F.sum("discounts").alias("discounts")
    )
    mean_discount = F.col("discounts") / F.col("purchases")
    history_days, median_discount, max_purchases = daily_sales.agg(
        F.max(age), F.median(mean_discount), zero_if_null(F.max("purchases"))
    ).first()
    train_df = (
        genre_sales.sparkSession.range(1, (history_days or 0) + 1, numPartitions=1)
        .toDF("age")
        .join(daily_sales, "age", "left")
        .withColumn(
            "on_sale",
            zero_if_null(
                (mean_discount > F.lit(median_discount) + SALE_MARGIN).cast("int")
            ),
        )
    )
    trend_scale = F.when(age > 0, TREND_DAYS).otherwise(DAMPING_DAYS)
    weekday_indicators = [
        (F.pmod(age, F.lit(7)) == weekday).cast("int") for weekday in range(7)
    ]
    features = [
        F.tanh(age / trend_scale) * trend_scale / TREND_DAYS,
        F.col("on_sale"),
        *weekday_indicators,
    ]
    # Scaling labels by the daily maximum does not change the fit, but keeps early iterations from overshooting.
    return max_purchases * linear.fit(
        train_df,
        features,
        zero_if_null("purchases") / max_purchases,
        "poisson",
        1.0,
        _weight(),
    )


def forecast_genre_purchases(
    spark: SparkSession,
    data: ShopOrPath,
    first_day: str | date = date(2025, 11, 17),
    days: int = 14,
) -> DataFrame:
    """Forecast daily purchases per genre for ``days`` days starting at ``first_day``, assuming no sale days.

    Shop-wide volume is far less noisy than per-genre volume, so it is forecast first and then allocated
    by recent genre share. The model is a regularized Poisson regression on weekday, a damped trend
    and a sale-day indicator, trained on all earlier days.
    """
    shop = open_shop(spark, data)
    start_date = parse_day(first_day)
    past_purchases = shop.live(PURCHASES).filter(
        F.col("purchased_at") < timestamp_literal(start_date.isoformat())
    )
    genre_sales = materialize(
        with_game_attributes(past_purchases, shop, "genre_name")
        .groupBy(
            "genre_name",
            F.datediff(F.lit(start_date), utc_date("purchased_at")).alias("age"),
        )
        .agg(F.count("*").alias("purchases"), F.sum("discount_pct").alias("discounts"))
    )
    return (
        _genre_shares(genre_sales)
        .withColumns(
            {
                "age": F.explode(F.sequence(F.lit(0), F.lit(1 - days))),
                "on_sale": F.lit(0),
            }
        )
        .select(
            "genre_name",
            F.date_sub(F.lit(start_date), "age").alias("forecast_date"),
            (F.col("share") * _forecast_shop_volume(genre_sales)).alias(
                "expected_purchases"
            ),
        )
    )
