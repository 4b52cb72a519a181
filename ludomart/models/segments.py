"""User segmentation by purchase, review and session activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions.measures import zero_if_null
from ludomart.models.clusters import k_means
from ludomart.operators.joins import union_all
from ludomart.schemas import PURCHASES, REVIEWS, SESSIONS, USERS
from ludomart.scratch import materialize
from ludomart.shop import ShopOrPath, Shop, open_shop

MEASURES = ("purchase_count", "review_count", "session_count", "minutes")


def _aggregate_user_activity(shop: Shop) -> DataFrame:
    one = F.lit(1)
    minutes = F.greatest("duration_min", F.lit(0))
    activity = union_all(
        [
            shop.live(USERS).select(
                F.col("id").alias("user_id"), one.alias("accounts")
            ),
            shop.live(PURCHASES).select("user_id", one.alias("purchase_count")),
            shop.live(REVIEWS).select("user_id", one.alias("review_count")),
            shop.live(SESSIONS).select(
                "user_id", one.alias("session_count"), minutes.alias("minutes")
            ),
        ]
    )
    totals = activity.groupBy("user_id").agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in ("accounts", *MEASURES))
    )
    return totals.filter(F.col("accounts") > 0).drop("accounts")


def segment_players(spark: SparkSession, data: ShopOrPath, count: int = 5) -> DataFrame:
    """Return each user's purchase, review and session counts, minutes played, and segment (0 is the least active).

    Segments are k-means clusters of the log-transformed, standardized measures, so that neither
    feature scale nor a few outlier accounts dominate the clustering.
    """
    user_activity = materialize(_aggregate_user_activity(open_shop(spark, data)))
    log_features = [F.log1p(name) for name in MEASURES]
    feature_stats = user_activity.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    scaled_features = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, feature_stats)
    ]
    return user_activity.withColumn(
        "segment", k_means(user_activity, scaled_features, count)
    )
