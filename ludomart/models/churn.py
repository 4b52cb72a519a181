"""Churn prediction for recently active players."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions.times import DAY, timestamp_literal, micros_between
from ludomart.models import linear
from ludomart.operators.joins import union_all
from ludomart.schemas import PURCHASES, SESSIONS
from ludomart.scratch import materialize
from ludomart.shop import ShopOrPath, Shop, open_shop

# A player is recently active with a session in the last RECENT_DAYS, and churns after CHURN_DAYS without one.
RECENT_DAYS = 56
CHURN_DAYS = 28


def _build_player_histories(shop: Shop, cutoff: Column, num_periods: int) -> DataFrame:
    """Snapshot recently active players' features at the cutoff (``period`` 0) and at each earlier period's start."""
    events = union_all(
        [
            shop.live(SESSIONS).select(
                "user_id", F.col("started_at").alias("at"), F.lit(True).alias("is_play")
            ),
            shop.live(PURCHASES).select(
                "user_id",
                F.col("purchased_at").alias("at"),
                F.lit(False).alias("is_play"),
            ),
        ]
    )
    age, is_session = F.col("age"), F.col("is_play")
    is_past_session = is_session & (age > 0)
    is_past_purchase = ~is_session & (age > 0)
    return (
        events.filter(F.col("at") < cutoff)
        .withColumn("period", F.explode(F.lit(list(range(num_periods + 1)))))
        .withColumn(
            "age", micros_between("at", cutoff) - F.col("period") * (CHURN_DAYS * DAY)
        )
        .groupBy("user_id", "period")
        .agg(
            F.count_if(is_past_session & (age <= RECENT_DAYS * DAY)).alias(
                "recent_sessions"
            ),
            F.count_if(is_past_session & (age <= 14 * DAY)).alias("fortnight_sessions"),
            F.count_if(is_past_session).alias("all_sessions"),
            F.count_if(is_past_purchase & (age <= 14 * DAY)).alias(
                "fortnight_purchases"
            ),
            F.count_if(is_past_purchase).alias("all_purchases"),
            (F.min(F.when(is_past_session, age)) / DAY).alias("days_idle"),
            (F.max(age) / DAY).alias("days_known"),
            F.max(F.when(is_past_session, F.col("at"))).alias("last_started_at"),
            F.bool_or(is_session & (age <= 0) & (age > -CHURN_DAYS * DAY)).alias(
                "stayed"
            ),
        )
        .filter(F.col("recent_sessions") > 0)
    )


def predict_player_churn(
    spark: SparkSession,
    data: ShopOrPath,
    cutoff: str | datetime = datetime(2025, 12, 1, tzinfo=UTC),
    training_periods: int = 3,
) -> DataFrame:
    """Predict the probability of no session in the 28 days after the cutoff for players active in the 56 days before.

    Fits a logistic regression on session and purchase recency and frequency, using the churn outcomes
    of earlier periods as labels. ``training_periods`` bounds the training set: each 28-day period
    contributes at most one labeled row per player. Features are computed over the full history.
    """
    histories = materialize(
        _build_player_histories(
            open_shop(spark, data), timestamp_literal(cutoff), training_periods
        )
    )
    feature_names = histories.drop(
        "user_id", "period", "last_started_at", "stayed"
    ).columns
    train_df = histories.filter(F.col("period") > 0)
    probability = linear.fit(
        train_df,
        [F.log1p(name) for name in feature_names],
        ~F.col("stayed"),
        "binomial",
        prior=0.5,
    )
    return histories.filter(F.col("period") == 0).select(
        "user_id",
        "recent_sessions",
        "last_started_at",
        probability.alias("churn_probability"),
    )
