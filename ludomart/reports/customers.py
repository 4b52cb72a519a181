"""Customer lifecycle reports: cohorts, RFM scores and the purchase-to-review funnel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludomart.functions.measures import as_total, zero_if_null, total
from ludomart.functions.times import (
    HOUR,
    micros_between,
    month_index,
    utc_date,
    utc_month,
)
from ludomart.operators.asof import Aggregation, with_earlier, with_later
from ludomart.operators.joins import lookup_join, union_all
from ludomart.operators.ranks import with_quantile_scores
from ludomart.plans.marts import with_game_attributes
from ludomart.schemas import (
    MONTH_COLUMN,
    USER_GAME_KEY,
    PURCHASES,
    REVIEWS,
    SESSIONS,
    USERS,
)
from ludomart.scratch import materialize
from ludomart.shop import ShopOrPath, Shop, open_shop


def _read_user_cohorts(shop: Shop) -> DataFrame:
    return shop.live(USERS).select(
        F.col("id").alias("user_id"),
        utc_month("registered_at").alias("cohort"),
        month_index(utc_date("registered_at")).alias("cohort_month"),
    )


def cohort_revenue(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return revenue by monthly registration cohort, currency and months since registration.

    Dividing ``cumulative_revenue`` by ``cohort_size``, which includes non-buyers, gives the lifetime value
    per user to date. Purchases by unknown users are excluded.
    """
    shop = open_shop(spark, data)
    user_cohorts = _read_user_cohorts(shop)
    monthly_spend = (
        shop.live(PURCHASES)
        .groupBy(
            "user_id", "currency", month_index(utc_date("purchased_at")).alias("month")
        )
        .agg(F.sum("price_paid").alias("spent"))
    )
    cumulative_window = Window.partitionBy("cohort", "currency").orderBy("month_offset")
    return (
        monthly_spend.join(user_cohorts, "user_id")
        .groupBy(
            "cohort",
            "currency",
            (F.col("month") - F.col("cohort_month")).alias("month_offset"),
        )
        .agg(F.count("*").alias("buyers"), total("spent").alias("revenue"))
        .withColumn(
            "cumulative_revenue", as_total(F.sum("revenue").over(cumulative_window))
        )
        .join(
            user_cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size")),
            "cohort",
        )
        .select(
            "cohort",
            "currency",
            "month_offset",
            "cohort_size",
            "buyers",
            "revenue",
            "cumulative_revenue",
        )
    )


def cohort_retention(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return the share of each registration cohort active in each month, through the last month with sessions.

    ``month_offset`` 0 is the registration month. Sessions are attributed to the month in which they start,
    and months with no activity in a cohort are reported as 0.
    """
    shop = open_shop(spark, data)
    user_cohorts = _read_user_cohorts(shop)
    session_months = shop.live(SESSIONS).select(
        "user_id", month_index(utc_date("started_at")).alias("month")
    )
    active_counts = (
        session_months.distinct()
        .join(user_cohorts, "user_id")
        .groupBy(
            "cohort", (F.col("month") - F.col("cohort_month")).alias("month_offset")
        )
        .agg(F.count("*").alias("active_users"))
    )
    return (
        user_cohorts.groupBy("cohort", "cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn(
            "age", session_months.agg(F.max("month")).scalar() - F.col("cohort_month")
        )
        .filter(F.col("age") >= 0)
        .select(
            "cohort",
            F.explode(F.sequence(F.lit(0), "age")).alias("month_offset"),
            "cohort_size",
        )
        .join(active_counts, ["cohort", "month_offset"], "left")
        .withColumn("active_users", zero_if_null("active_users"))
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def buyer_value_scores(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return each buyer's recency, frequency and spend (RFM) quintile scores, from 1 to 5, within each currency.

    The scores are used for campaign targeting, such as finding lapsed high-value buyers. 5 is best,
    and tied buyers share the lower score.
    """
    buyers = materialize(
        open_shop(spark, data)
        .live(PURCHASES)
        .groupBy("user_id", "currency")
        .agg(
            F.max("purchased_at").alias("last_purchase_at"),
            F.count("*").alias("purchase_count"),
            total("price_paid").alias("revenue"),
        )
    )
    measures = {
        "recency_score": (F.unix_micros("last_purchase_at"), HOUR),
        "frequency_score": (F.col("purchase_count"), 100),
        "spend_score": (F.col("revenue") * 100, 1000),
    }
    return with_quantile_scores(buyers, "currency", measures, levels=5).select(
        *buyers.columns, *measures
    )


def purchase_play_review_funnel(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Count the purchases that were then played, and then reviewed, by genre and purchase month.

    The steps must occur in order, with no time limit between them. Sessions before the purchase are
    ignored, as are reviews before the first qualifying session.
    """
    shop = open_shop(spark, data)
    purchases = shop.live(PURCHASES).select(
        *USER_GAME_KEY, F.col("purchased_at").alias("at")
    )
    sessions = shop.live(SESSIONS).withColumnRenamed("started_at", "at")
    latest_reviews = (
        shop.live(REVIEWS)
        .groupBy(*USER_GAME_KEY)
        .agg(F.max("created_at").alias("reviewed_at"))
    )
    purchases_with_first_play = with_later(
        purchases, sessions, USER_GAME_KEY, first_play=Aggregation(F.min, F.col("at"))
    )
    return (
        with_game_attributes(
            lookup_join(purchases_with_first_play, latest_reviews, *USER_GAME_KEY),
            shop,
            "genre_name",
        )
        .groupBy("genre_name", utc_month("at").alias(MONTH_COLUMN))
        .agg(
            F.count("*").alias("purchased"),
            F.count("first_play").alias("played"),
            F.count_if(F.col("reviewed_at") >= F.col("first_play")).alias("reviewed"),
            (F.avg(micros_between("at", "first_play")) / HOUR).alias(
                "avg_hours_to_play"
            ),
        )
    )


def playtime_before_review(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Return each review with its author's purchase status and playtime for the game as of the review time.

    This helps identify reviews based on little or no play. Only sessions that had ended by the time the
    review was written are counted.
    """
    shop = open_shop(spark, data)
    reviews = shop.live(REVIEWS).select(
        "id", *USER_GAME_KEY, "rating", F.col("created_at").alias("at")
    )
    events = union_all(
        [
            shop.live(PURCHASES).withColumn("at", F.col("purchased_at")),
            shop.live(SESSIONS).withColumn("at", F.col("ended_at")),
        ]
    )
    return with_earlier(
        reviews,
        events,
        USER_GAME_KEY,
        bought_at=Aggregation(F.min, F.col("purchased_at")),
        sessions=Aggregation(F.sum, F.isnotnull("ended_at").cast("int")),
        minutes=Aggregation(F.sum, F.col("duration_min")),
        last_played_at=Aggregation(F.max, F.col("ended_at")),
    ).select(
        "id",
        *USER_GAME_KEY,
        "rating",
        F.isnotnull("bought_at").alias("bought_before"),
        zero_if_null("sessions").alias("sessions_before"),
        zero_if_null("minutes").alias("minutes_before"),
        "last_played_at",
    )
