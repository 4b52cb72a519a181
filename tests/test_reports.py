"""Edge-case tests for batch and streaming reports, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from ludomart.catalog import QUERIES
from ludomart.functions.times import DAY, HOUR
from tests.shops import SMALL_SHOP
from tests.support import at, to_sorted_tuples, write_export

FIRST, SECOND = "2024-03-01", "2024-03-08"
PURCHASES = [
    ("p1", "u1", "g1", "10.00", 0, "USD", "2024-01-31 23:59:59.999999"),
    ("p2", "u1", "g2", "30.00", 50, "USD", "2024-01-31 23:59:59.999999"),
    ("p3", "u2", "g1", "5.00", 0, "USD", "2024-02-01"),
    ("p4", "u1", "g3", "0.00", 100, "usd", "2024-03-08"),
    ("p5", "nobody", "g2", "2.00", 50, "USD", "2024-03-08"),
]
SESSIONS = [
    ("s1", "u1", "g1", "2024-01-31 22:00", "2024-02-01", 120),
    ("s2", "u1", "g1", "2024-01-31 23:00", "2024-02-02", 1500),
    ("s3", "u2", "g1", "2024-02-01", "2024-02-01 01:00", 60),
    ("s4", "u2", "g1", "2024-02-02", None, 0),
    ("s5", "nobody", "g3", "2024-03-02", None, 0),
]
TABLES = {
    "purchases": PURCHASES,
    "raw_purchases": [
        *((*row, SECOND) for row in PURCHASES * 2),
        ("p1", "u1", "g2", "99.00", 0, "EUR", "2023-12-01", FIRST),
    ],
    "game_sessions": SESSIONS,
    "raw_game_sessions": [
        *((*row, SECOND) for row in SESSIONS * 2),
        ("s1", "u1", "g1", "2023-12-01", None, 0, FIRST),
    ],
    "raw_users": [
        ("u1", "ash", "FI", "2024-01-01", FIRST),
        ("u1", "ash", "NA", "2024-01-01", SECOND),
        ("u2", "birch", "", "2024-02-01", SECOND),
    ],
    "raw_reviews": [
        ("r1", "u1", "g1", 1, 0, "2024-01-05", FIRST),
        ("r1", "u1", "g1", 9, 1, "2024-01-05", SECOND),
        ("r2", "u1", "g1", 4, 1, "2024-02-05", SECOND),
        ("r20", "u1", "g1", 2, 0, "2024-02-05", SECOND),
        ("r4", "u2", "gx", 7, 0, "2024-02-06", FIRST),
    ],
    "insert_requests": [
        *[
            {
                "request_id": 1,
                "received_at": "2024-03-08 10:00",
                "target": "users",
                "username": "",
                "email": "",
            }
        ]
        * 2,
        {
            "request_id": 2,
            "received_at": "2024-03-08 09:59:59.999999",
            "target": "users",
            "username": "elm",
        },
        {"request_id": 3, "received_at": "2024-03-08 10:00"},
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    folder = write_export(tmp_path_factory.mktemp("edges"), **(SMALL_SHOP | TABLES))
    return lambda name: to_sorted_tuples(QUERIES[name](spark, folder))


def test_developer_revenue_uses_previous_calendar_month_and_null_share_for_zero_total(
    report,
):
    assert report("revenue_by_developer") == [
        ("", "usd", "2024-03", 1, 0, None, 0),
        ("Moss & Ivy", "USD", "2024-01", 1, 30, 0.75, 0),
        ("Moss & Ivy", "USD", "2024-03", 1, 2, 1.0, 0),
        ("Tin Owl", "USD", "2024-01", 1, 10, 0.25, 0),
        ("Tin Owl", "USD", "2024-02", 1, 5, 1.0, 10),
    ]


def test_revenue_is_additive_across_grouping_levels_but_distinct_buyers_are_not(report):
    assert [
        row[1:] for row in report("revenue_country_genre_totals") if row[0] == "USD"
    ] == [
        ("country", "", "*", 2, 2, 7),
        ("country", "NA", "*", 2, 1, 40),
        ("detail", "", "Puzzle", 1, 1, 2),
        ("detail", "", "Racing", 1, 1, 5),
        ("detail", "NA", "Puzzle", 1, 1, 30),
        ("detail", "NA", "Racing", 1, 1, 10),
        ("genre", "*", "Puzzle", 2, 2, 32),
        ("genre", "*", "Racing", 2, 2, 15),
        ("total", "*", "*", 4, 3, 47),
    ]


def test_purchase_is_fully_attributed_to_each_platform_or_blank_if_none(report):
    assert report("revenue_by_platform") == [
        ("", "2024-01", "USD", 1, 30, 0),
        ("", "2024-03", "USD", 1, 2, 0),
        ("Windows", "2024-03", "usd", 1, 0, 0),
        ("mac", "2024-01", "USD", 1, 10, 0),
        ("mac", "2024-02", "USD", 1, 5, 0),
        ("windows", "2024-01", "USD", 1, 10, 0),
        ("windows", "2024-02", "USD", 1, 5, 0),
    ]


def test_revenue_trend_fills_missing_dates_for_every_currency(report):
    trend = {row[:2]: row[2:] for row in report("daily_revenue_trend")}
    assert len(trend) == 2 * (1 + 29 + 8)
    assert trend["USD", date(2024, 2, 1)] == (1, 5, 45, 5)
    assert trend["USD", date(2024, 2, 6)] == (0, 0, 45, 5)
    assert trend["USD", date(2024, 2, 7)] == (0, 0, 5, 5)
    assert trend["usd", date(2024, 1, 31)] == (0, 0, 0, 0)


def test_games_are_ranked_within_their_genre_and_month(report):
    assert report("top_games_by_month") == [
        ("2024-01", "Puzzle", 1, "g2", " Knots ", 1),
        ("2024-01", "Racing", 1, "g1", "Gravel Cup", 1),
        ("2024-02", "Racing", 1, "g1", "Gravel Cup", 1),
        ("2024-03", "", 1, "g3", "Stray", 1),
        ("2024-03", "Puzzle", 1, "g2", " Knots ", 1),
    ]


def test_purchases_tied_at_earliest_timestamp_all_count_as_first(report):
    assert report("revenue_by_discount") == [
        ("", "usd", 100, 1, 0, 0),
        ("Puzzle", "USD", 50, 2, 32, 2),
        ("Racing", "USD", 0, 2, 15, 2),
    ]


def test_purchase_before_first_snapshot_uses_earliest_country(report):
    assert report("revenue_by_country_at_purchase") == [
        ("2024-01", "FI", "USD", 2, 40, 2),
        ("2024-02", "", "USD", 1, 5, 0),
        ("2024-03", "", "USD", 1, 2, 0),
        ("2024-03", "NA", "usd", 1, 0, 0),
    ]


def test_cohorts_exclude_unknown_users(report):
    assert report("cohort_revenue") == [
        ("2024-01", "USD", 0, 1, 1, 40, 40),
        ("2024-01", "usd", 2, 1, 1, 0, 0),
        ("2024-02", "USD", 0, 1, 1, 5, 5),
    ]


def test_retention_extends_to_last_month_with_any_session(report):
    assert report("cohort_retention") == [
        ("2024-01", 0, 1, 1, 1.0),
        ("2024-01", 1, 1, 0, 0.0),
        ("2024-01", 2, 1, 0, 0.0),
        ("2024-02", 0, 1, 1, 1.0),
        ("2024-02", 1, 1, 0, 0.0),
    ]


def test_running_average_rating_is_weighted_by_review_count(report):
    assert report("rating_trend_by_genre") == [
        ("", "", "2024-02", 1, 7.0, 0.0, 7.0),
        ("Racing", "NA", "2024-01", 1, 9.0, 1.0, 9.0),
        ("Racing", "NA", "2024-02", 2, 3.0, 0.5, 5.0),
    ]


def test_active_players_use_seven_and_thirty_day_rolling_windows(report):
    counts_by_day = {row[0]: row[1:] for row in report("daily_active_players")}
    assert len(counts_by_day) == 1 + 29 + 2
    assert counts_by_day[date(2024, 2, 1)] == (1, 2, 2, 1)
    assert counts_by_day[date(2024, 2, 6)] == (0, 2, 2, 0)
    assert counts_by_day[date(2024, 2, 7)] == (0, 1, 2, 0)
    assert counts_by_day[date(2024, 2, 29)] == (0, 0, 2, 0)
    assert counts_by_day[date(2024, 3, 1)] == (0, 0, 1, 0)


def test_back_to_back_sessions_do_not_overlap(report):
    assert report("peak_concurrent_sessions") == [("g1", 2, at("2024-01-31 23:00"), 3)]


def test_session_ending_at_midnight_is_excluded_from_next_day(report):
    assert report("net_playtime_by_day") == [
        ("u1", date(2024, 1, 31), 2 * HOUR, 3 * HOUR),
        ("u1", date(2024, 2, 1), DAY, DAY),
        ("u2", date(2024, 2, 1), HOUR, HOUR),
    ]


def test_scorecard_has_no_join_fan_out_between_fact_tables(report):
    assert report("game_scorecard") == [
        ("g1", "Gravel Cup", "Racing", "Tin Owl", 2, 15, 3, 5.0, 2, 1680, 0),
        ("g2", " Knots ", "Puzzle", "Moss & Ivy", 2, 32, 0, None, 0, 0, 2),
        ("g3", "Stray", "", "", 1, 0, 0, None, 1, 0, 1),
    ]


def test_streaming_upsert_closes_session_and_moves_it_to_new_month(report):
    first, *_, last = sessions = report("stream_sessions_mart")
    assert len(sessions) == 5
    assert first == (
        "s1",
        date(2024, 1, 31),
        "2024-01",
        "u1",
        "NA",
        "g1",
        "Gravel Cup",
        "Racing",
        120,
        False,
    )
    assert last == (
        "s5",
        date(2024, 3, 2),
        "2024-03",
        "nobody",
        "",
        "g3",
        "Stray",
        "",
        0,
        True,
    )


def test_streaming_revenue_retracts_corrected_purchase_from_original_date(report):
    assert report("stream_daily_revenue") == [
        (date(2024, 1, 31), "Puzzle", "USD", 1, 30),
        (date(2024, 1, 31), "Racing", "USD", 1, 10),
        (date(2024, 2, 1), "Racing", "USD", 1, 5),
        (date(2024, 3, 8), "", "usd", 1, 0),
        (date(2024, 3, 8), "Puzzle", "USD", 1, 2),
    ]


def test_streaming_ratings_break_timestamp_ties_by_smallest_review_id(report):
    assert report("stream_game_ratings") == [
        ("g1", 1, 4.0, 1, at("2024-02-05")),
        ("gx", 1, 7.0, 0, at("2024-02-06")),
    ]


def test_window_start_is_inclusive_and_empty_strings_are_not_missing(report):
    windows = report("stream_request_monitor")
    assert [row[2:] for row in windows if row[1] == ""] == [(1, 0)] * 4
    user_windows = [
        (f"{row[0]:%H:%M}", *row[2:]) for row in windows if row[1] == "users"
    ]
    assert user_windows == [
        ("09:00", 1, 1),
        ("09:15", 2, 1),
        ("09:30", 2, 1),
        ("09:45", 2, 1),
        ("10:00", 1, 0),
    ]


def test_purchase_matches_sessions_on_both_bounds_of_one_day_window(report):
    matches = {row[0]: row[4:] for row in report("stream_purchase_first_play")}
    assert matches == dict.fromkeys(("p1", "p2", "p4", "p5"), (0, None)) | {
        "p3": (2, at("2024-02-01"))
    }
