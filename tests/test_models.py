"""Models outperform simple baselines on holdout data, with no leakage of future data into training."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ludomart import Shop
from ludomart.models.churn import predict_player_churn
from ludomart.models.clusters import k_means
from ludomart.models.forecast import forecast_genre_purchases
from ludomart.models.recommendations import recommend_games
from ludomart.models.reviews import classify_review_text, predict_review_ratings
from ludomart.models.segments import MEASURES, segment_players
from ludomart.schemas import FACTS, REVIEWS, Table
from ludomart.sources.exports import Export
from tests.support import assert_frames_equal, at, data_folder, to_sorted_tuples

NOVEMBER = at("2025-11-01")
DECEMBER = at("2025-12-01")
FORECAST_START = at("2025-11-17")
CUTOFFS = {
    recommend_games: NOVEMBER,
    predict_review_ratings: NOVEMBER,
    classify_review_text: NOVEMBER,
    predict_player_churn: DECEMBER,
    forecast_genre_purchases: FORECAST_START,
}


@pytest.fixture
def sample() -> str:
    return data_folder("sf0.1")


def read(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def games_by_user(df: pd.DataFrame) -> dict[str, set]:
    return df.groupby("user_id").game_id.agg(set).to_dict()


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, sample):
    purchases = read(sample, "purchases")
    games = read(sample, "games")
    is_train = purchases.purchased_at < NOVEMBER
    owned = games_by_user(purchases[is_train])
    holdout = games_by_user(purchases[~is_train])
    recommended = games_by_user(recommend_games(spark, sample).toPandas())
    sales = purchases[is_train].game_id.value_counts()
    best_sellers = sorted(
        games[games.is_active].id, key=lambda game: (-sales.get(game, 0), game)
    )

    users = owned.keys() & holdout.keys()
    baseline = {
        user: [game for game in best_sellers if game not in owned[user]][:10]
        for user in users
    }
    hits, baseline_hits = (
        sum(not holdout[user].isdisjoint(recs[user]) for user in users)
        for recs in (recommended, baseline)
    )
    assert hits >= 1.3 * baseline_hits


def test_recommends_up_to_ten_eligible_games_per_buyer(spark, awkward_export):
    purchases = read(awkward_export, "purchases")
    games = read(awkward_export, "games")
    recs = recommend_games(spark, awkward_export).toPandas().sort_values("position")
    for user, owned in games_by_user(
        purchases[purchases.purchased_at < NOVEMBER]
    ).items():
        eligible = set(games[games.is_active].id) - owned
        user_recs = recs[recs.user_id == user]
        assert list(user_recs.position) == list(range(1, min(10, len(eligible)) + 1))
        assert (
            user_recs.game_id.is_unique
            and set(user_recs.game_id) <= eligible
            and user_recs.score.is_monotonic_decreasing
        )


def test_buyer_of_unknown_games_gets_recommendations(spark, shop_with):
    recs_df = recommend_games(spark, shop_with()).where("user_id = 'nobody'")
    assert to_sorted_tuples(recs_df.select("position", "game_id")) == [
        (1, "g1"),
        (2, "g3"),
    ]


def test_predicted_ratings_beat_mean_baseline(spark, sample):
    reviews = read(sample, "reviews")
    holdout = predict_review_ratings(spark, sample).toPandas().merge(reviews, on="id")
    mean = reviews[reviews.created_at < NOVEMBER].rating.mean()
    assert (
        len(holdout) == (reviews.created_at >= NOVEMBER).sum()
        and holdout.predicted_rating.between(1, 10).all()
    )
    assert np.linalg.norm(
        holdout.rating - holdout.predicted_rating
    ) <= 0.92 * np.linalg.norm(holdout.rating - mean)


def test_review_classifier_meets_auc_threshold(spark, sample):
    holdout = (
        classify_review_text(spark, sample)
        .toPandas()
        .merge(read(sample, "reviews"), on="id")
    )
    assert holdout.positive_probability.between(0, 1).all()
    assert area_under_curve(holdout.is_positive, holdout.positive_probability) >= 0.75


def test_review_classifier_uses_full_text_and_ignores_case(spark, shop_with):
    train = [
        ("a", "u", "g", 9, "good", True, "2025-01-01"),
        ("b", "u", "g", 1, "bad", False, "2025-01-01"),
    ]
    bodies = {
        "lower": "good",
        "upper": "GOOD",
        "long": ". " * 50_000 + "good",
        "other": "bad",
        "blank": " \r\n\t",
    }
    holdout = [
        (review_id, "u", "g", 5, body, True, "2025-12-01")
        for review_id, body in bodies.items()
    ]
    probabilities = dict(
        to_sorted_tuples(
            classify_review_text(spark, shop_with(reviews=train + holdout))
        )
    )
    assert (
        probabilities["lower"]
        == probabilities["upper"]
        == probabilities["long"]
        > 0.5
        > probabilities["other"]
    )
    assert "blank" not in probabilities


def test_churn_model_scores_recent_players_and_meets_auc_threshold(spark, sample):
    sessions = read(sample, "game_sessions")
    age = DECEMBER - sessions.started_at
    recent_starts = (
        sessions[(age > timedelta(0)) & (age <= timedelta(days=56))]
        .groupby("user_id")
        .started_at
    )
    retained_users = sessions[
        (age <= timedelta(0)) & (age > timedelta(days=-28))
    ].user_id
    predictions = (
        predict_player_churn(spark, sample).toArrow().to_pandas().sort_values("user_id")
    )

    assert list(zip(predictions.user_id, predictions.recent_sessions)) == list(
        recent_starts.size().items()
    )
    assert list(predictions.last_started_at) == list(recent_starts.max())
    assert (
        area_under_curve(
            ~predictions.user_id.isin(retained_users), predictions.churn_probability
        )
        >= 0.77
    )


def test_segments_have_low_within_cluster_variance(spark, sample):
    users = segment_players(spark, sample).toPandas()
    log_features = np.log1p(users[list(MEASURES)])
    standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = standardized - standardized.groupby(users.segment).transform("mean")
    minutes = read(sample, "game_sessions").groupby("user_id").duration_min.sum()

    assert sorted(users.user_id) == sorted(read(sample, "users").id) and set(
        users.segment
    ) == set(range(5))
    assert (users.minutes == users.user_id.map(minutes).fillna(0)).all()
    assert (
        np.square(residuals.values).sum() <= 0.2 * np.square(standardized.values).sum()
    )


@pytest.mark.parametrize("different", [1, 3, 5])
def test_k_means_assigns_rare_points_to_separate_clusters(spark, different):
    df = spark.range(5000).select(
        F.least("id", F.lit(different - 1)).cast("double").alias("x")
    )
    clusters_df = df.select(
        "x", k_means(df, [F.col("x")], 5).alias("cluster")
    ).distinct()
    assert sorted(to_sorted_tuples(clusters_df)) == [(x, x) for x in range(different)]


def test_forecast_beats_recent_mean_baseline(spark, sample):
    purchases = read(sample, "purchases")
    genre_ids = purchases.game_id.map(read(sample, "games").set_index("id").genre_id)
    genres = genre_ids.map(read(sample, "genres").set_index("id").name).fillna("")
    sales = pd.crosstab(purchases.purchased_at.dt.date, genres)
    start = FORECAST_START.date()
    forecast = forecast_genre_purchases(spark, sample).toPandas()
    predicted = forecast.pivot(
        index="forecast_date", columns="genre_name", values="expected_purchases"
    )

    assert list(predicted.index) == [start + timedelta(days=day) for day in range(14)]
    actual = sales.loc[predicted.index]
    recent = sales.loc[start - timedelta(days=28) : start - timedelta(days=1)]
    assert (
        np.abs((actual - predicted).values).mean()
        < np.abs((actual - recent.mean()).values).mean()
    )


def test_forecast_learns_weekly_seasonality_and_adjusts_for_past_promotion(
    spark, shop_with
):
    def baseline_count(day: date) -> int:
        return 30 if day.weekday() >= 5 else 10

    purchases = []
    for age in range(1, 71):
        day, on_sale = FORECAST_START - timedelta(days=age), age <= 7
        count = baseline_count(day) * (3 if on_sale else 1)
        purchases += [
            (f"{age}-{n}", "u1", "g1", "1.00", 50 * on_sale, "USD", day)
            for n in range(count)
        ]
    for _, day, predicted in to_sorted_tuples(
        forecast_genre_purchases(spark, shop_with(purchases=purchases))
    ):
        assert predicted == pytest.approx(baseline_count(day), rel=0.05)


def forecast_from_counts(spark, shop_with, counts: dict[int, int]) -> dict[date, float]:
    """Return the daily forecast for purchase counts keyed by number of days before ``FORECAST_START``."""
    days = [
        FORECAST_START - timedelta(days=age)
        for age, count in counts.items()
        for _ in range(count)
    ]
    purchases = [
        (str(i), "u1", "g1", "1.00", 0, "USD", day) for i, day in enumerate(days)
    ]
    return {
        day: count
        for _, day, count in to_sorted_tuples(
            forecast_genre_purchases(spark, shop_with(purchases=purchases))
        )
    }


@pytest.mark.parametrize("history", [7, 27])
def test_forecast_learns_weekly_seasonality_from_short_history(
    spark, shop_with, history
):
    counts = {age: 30 if age % 7 in (1, 2) else 10 for age in range(1, history + 1)}
    for day, predicted in forecast_from_counts(spark, shop_with, counts).items():
        assert predicted == pytest.approx(30 if day.weekday() >= 5 else 10, rel=0.05)


def test_forecast_trains_on_data_older_than_one_year(spark, shop_with, monkeypatch):
    monkeypatch.setattr("ludomart.models.forecast.HALF_LIFE", 10_000)
    counts = {age: 2 if age <= 365 else 6 for age in range(1, 500)}
    assert max(forecast_from_counts(spark, shop_with, counts).values()) < 1.5


def test_forecast_beats_recent_mean_by_ten_percent_at_high_volume(spark, shop_with):
    ages = np.arange(-13, 85)
    rates = 400 * np.exp(-ages / 500) * np.where(np.isin(ages % 7, (1, 2)), 1.3, 1)
    counts = np.random.default_rng(6).poisson(rates)
    forecast = forecast_from_counts(spark, shop_with, dict(zip(ages.tolist(), counts)))
    actual = counts[13::-1]
    recent_mean = counts[14:42].mean()
    assert actual.sum() > 5000
    assert (
        np.abs(actual - list(forecast.values())).mean()
        < 0.9 * np.abs(actual - recent_mean).mean()
    )


def test_forecast_stays_bounded_with_outlier_date_and_sudden_spike(spark, shop_with):
    days = ["1900-01-01", "2025-11-15", *["2025-11-16"] * 100]
    purchases = [
        (str(i), "u1", "g1", "1.00", 0, "USD", day) for i, day in enumerate(days)
    ]
    forecast = to_sorted_tuples(
        forecast_genre_purchases(spark, shop_with(purchases=purchases))
    )
    assert len(forecast) == 14 and all(
        0 <= predicted <= 200 for _, _, predicted in forecast
    )


class AlteredFutureSource(Export):
    """Export that alters review labels and drops all other fact rows from ``cutoff`` onward."""

    cutoff = NOVEMBER

    def read(self, table: Table):
        df = super().read(table)
        if table not in FACTS:
            return df
        is_future = F.col(table.event_time) >= self.cutoff
        if table != REVIEWS:
            return df.where(~is_future)
        rating = F.when(is_future, 1).otherwise(F.col("rating"))
        return df.withColumns(
            {"rating": rating, "is_positive": F.col("is_positive") != is_future}
        )


@pytest.mark.parametrize("model", CUTOFFS)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_export, monkeypatch, model
):
    monkeypatch.setattr(AlteredFutureSource, "cutoff", CUTOFFS[model])
    predictions = model(spark, awkward_export).toArrow()
    assert predictions.num_rows and not predictions.to_pandas().isna().any(axis=None)
    assert_frames_equal(
        model(spark, Shop(spark, AlteredFutureSource(spark, awkward_export))),
        predictions,
    )


@pytest.mark.parametrize(
    ("model", "cutoff", "middle"),
    [
        (predict_review_ratings, "2024-01-01", 5.5),
        (classify_review_text, "2024-01-01", 0.5),
        (predict_player_churn, "2024-03-01", 0.5),
    ],
)
def test_model_without_training_data_predicts_midpoint(
    spark, shop_with, model, cutoff, middle
):
    assert {row[-1] for row in to_sorted_tuples(model(spark, shop_with(), cutoff))} == {
        middle
    }


@pytest.mark.parametrize("model", [*CUTOFFS, segment_players])
def test_empty_tables_produce_no_rows(spark, empty_export, model):
    assert model(spark, empty_export).collect() == []
