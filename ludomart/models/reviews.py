"""Rating prediction and sentiment classification for reviews."""

from datetime import UTC, datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions.measures import zero_if_null
from ludomart.functions.times import timestamp_literal
from ludomart.operators.joins import lookup_join
from ludomart.rules import HIGHEST_RATING, LOWEST_RATING
from ludomart.schemas import USER_GAME_KEY, REVIEWS
from ludomart.shop import ShopOrPath, open_shop

CUTOFF = datetime(2025, 11, 1, tzinfo=UTC)

# Pseudo-counts of average reviews that shrink the game and user biases toward zero.
GAME_PRIOR_REVIEWS = 2
USER_PRIOR_REVIEWS = 4

# A run of letters and digits in any script, or one symbol such as an emoji.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"
# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_FEATURES = 2**18
# Additive smoothing per hash bucket. Most buckets are empty, so a value of 1 would dominate the observed counts.
SMOOTHING = 0.01


def _split(reviews: DataFrame, cutoff: str | datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("created_at") < timestamp_literal(cutoff)
    return reviews.filter(is_before_cutoff), reviews.filter(~is_before_cutoff)


def _estimate_biases(
    reviews: DataFrame, key: str, baseline: Column, prior_reviews: int, name: str
) -> DataFrame:
    return reviews.groupBy(key).agg(
        (F.sum(F.col("rating") - baseline) / (F.count("*") + prior_reviews)).alias(name)
    )


def predict_review_ratings(
    spark: SparkSession, data: ShopOrPath, cutoff: str | datetime = CUTOFF
) -> DataFrame:
    """Predict the rating of each review at or after the cutoff, training on earlier reviews.

    The prediction is the global mean plus a game bias and a user bias, clipped to the rating scale.
    Biases are regularized, so games and users with few reviews stay close to the mean.
    """
    train_df, scoring_df = _split(open_shop(spark, data).live(REVIEWS), cutoff)
    midpoint = F.lit((LOWEST_RATING + HIGHEST_RATING) / 2)
    global_mean = F.lit(train_df.agg(F.coalesce(F.avg("rating"), midpoint)).first()[0])
    game_biases = _estimate_biases(
        train_df, "game_id", global_mean, GAME_PRIOR_REVIEWS, "quality"
    )
    user_biases = _estimate_biases(
        lookup_join(train_df, game_biases, "game_id"),
        "user_id",
        global_mean + F.col("quality"),
        USER_PRIOR_REVIEWS,
        "mood",
    )
    rating = global_mean + zero_if_null("quality") + zero_if_null("mood")
    clipped_rating = F.least(
        F.greatest(rating, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    ).alias("predicted_rating")
    return lookup_join(
        lookup_join(scoring_df, game_biases, "game_id"), user_biases, "user_id"
    ).select("id", *USER_GAME_KEY, clipped_rating)


def _with_term_features(reviews: DataFrame) -> DataFrame:
    """Add hashed unigrams and bigrams of the full body as ``features``. Bigrams capture phrases like 'not bad'."""
    tokenized_df = reviews.withColumn(
        "words", F.regexp_extract_all(F.lower("body"), F.lit(WORD_PATTERN), 0)
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized_df)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(
        bigrams_df.withColumn("terms", F.concat("words", "pairs"))
    )


def classify_review_text(
    spark: SparkSession, data: ShopOrPath, cutoff: str | datetime = CUTOFF
) -> DataFrame:
    """Predict from text alone the probability that each non-blank review at or after the cutoff is positive.

    Trains Naive Bayes in one pass over the earlier reviews. A low probability for a review
    flagged positive suggests that its author left the flag at its default.
    """
    text_reviews = (
        open_shop(spark, data).live(REVIEWS).filter(F.col("body").rlike(r"[^ \t\r\n]"))
    )
    train_df, scoring_df = _split(text_reviews, cutoff)
    positive_count, total_count = train_df.agg(
        F.count_if("is_positive"), F.count("*")
    ).first()
    if positive_count in (0, total_count):
        return scoring_df.select(
            "id",
            F.lit((positive_count + 1) / (total_count + 2)).alias(
                "positive_probability"
            ),
        )
    labeled_df = _with_term_features(train_df).withColumn(
        "label", F.col("is_positive").cast("double")
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(labeled_df)
    probability = vector_to_array("probability")[1]
    return model.transform(_with_term_features(scoring_df)).select(
        "id", probability.alias("positive_probability")
    )
