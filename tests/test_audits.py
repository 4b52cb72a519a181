"""Tests for every audit on a small load history with hand-computed results. Names and addresses are synthetic."""

from datetime import date

import pytest

from ludomart.catalog import QUERIES
from tests.shops import SMALL_SHOP
from tests.support import at, to_sorted_tuples, write_export

# Three load runs: A and B are exactly one lookback window apart, and B equals the default ``as_of``.
A = at("2025-09-24")
B = at("2025-10-01")
C = at("2025-12-30")
HISTORY = {
    "users": [
        ("u1", "ash", "ash@example.test", "DE", "0.00", "2025-01-01"),
        ("u3", "cedar", "ash@example.test", None, None, "2025-12-31"),
    ],
    "raw_users": [
        *[("u1", "ash", "DE", "2025-01-01", A)] * 2,
        ("u1", "ash", "de", "2025-01-01", B),
        ("u1", "ash", "DE", "2025-01-01", C),
        ("u2", "birch", "", "2025-01-01", A),
        ("u2", "ash", "", "2025-01-01", C),
    ],
    "purchases": [
        ("p1", "u1", "g1", "12.00", 0, "USD", "2025-10-01"),
        ("p3", "u3", "g1", "5.00", 100, "USD", "2025-12-29 03:00"),
        ("p4", "u1", "g2", "1.00", 0, "usd", "2025-12-22 23:59:59.999999"),
    ],
    "raw_purchases": [
        *(
            ("p1", "u1", "g1", "10.00", 0, "USD", "2025-09-23", loaded_at)
            for loaded_at in (A, A, B)
        ),
        ("p2", "u1", "g1", "7.00", 101, "USD", "2025-09-30 12:00", B),
    ],
    "reviews": [("r1", "u1", "g1", 9, "Only the source has this", True, "2025-09-23")],
    "raw_reviews": [
        ("r1", "u1", "g1", 4, 0, "2025-09-23", B),
        ("r1", "u1", "g1", 9, 1, "2025-09-23", C),
        ("r2", "u3", "gx", 0, 1, "2025-09-30", C),
    ],
    "game_sessions": [
        ("s1", "u1", "g2", "2025-12-29", None, None),
        ("s2", "u1", "g2", "2025-12-29 12:00", "2025-12-29 13:00", 60),
    ],
    "raw_game_sessions": [
        ("s1", "u1", "g2", "2025-12-29", None, 0, C),
        ("s2", "u1", "g2", "2025-12-29 12:00", "2025-12-29 12:00", 0, C),
    ],
}


@pytest.fixture(scope="module")
def audit(spark, tmp_path_factory):
    folder = write_export(tmp_path_factory.mktemp("history"), **(SMALL_SHOP | HISTORY))
    return lambda name: to_sorted_tuples(QUERIES[name](spark, folder))


def test_raw_audit_reports_constraint_violations(audit):
    rules = audit("audit_raw_constraints")
    assert len(rules) == 14
    assert [rule for rule in rules if rule[3]] == [
        ("game_sessions", "end_after_start", 2, 1),
        ("games", "developer_exists", 3, 1),
        ("games", "genre_exists", 3, 1),
        ("purchases", "discount_range", 2, 1),
        ("purchases", "pair_unique", 2, 2),
        ("reviews", "game_exists", 2, 1),
        ("reviews", "rating_range", 2, 1),
        ("reviews", "user_exists", 2, 1),
        ("users", "username_unique", 2, 2),
    ]


def test_source_audit_also_checks_private_columns(audit):
    assert [rule for rule in audit("audit_source_constraints") if rule[3]] == [
        ("games", "developer_exists", 3, 1),
        ("games", "genre_exists", 3, 1),
        ("users", "balance_required", 2, 1),
        ("users", "email_unique", 2, 2),
    ]


def test_duplicate_keys_prefer_latest_record_then_smallest_id(audit):
    assert audit("raw_duplicate_keys") == [
        ("purchases", "u1|g1", 2, "p2"),
        ("users", "ash", 2, "u1"),
    ]


def test_orphan_fact_is_reported_once_per_missing_parent(audit):
    assert audit("raw_orphan_rows") == [
        ("reviews", "r2", "game", "gx", False),
        ("reviews", "r2", "user", "u3", True),
    ]


def test_row_count_reconciliation_defaults_missing_side_to_zero(audit):
    assert audit("reconcile_row_counts") == [
        ("game_sessions", "2025-12", 2, 2, 2, 0),
        ("purchases", "2025-09", 0, 4, 2, -2),
        ("purchases", "2025-10", 1, 0, 0, 1),
        ("purchases", "2025-12", 2, 0, 0, 2),
        ("reviews", "2025-09", 1, 3, 2, -1),
        ("users", "2025-01", 1, 6, 2, -1),
        ("users", "2025-12", 1, 0, 0, 1),
    ]


def test_fact_reconciliation_treats_next_run_window_start_as_inclusive(audit):
    assert audit("reconcile_fact_rows") == [
        ("game_sessions", "s2", "stale", at("2025-12-29 12:00"), True),
        ("purchases", "p1", "stale", at("2025-10-01"), False),
        ("purchases", "p2", "deleted", at("2025-09-30 12:00"), False),
        ("purchases", "p3", "missing", at("2025-12-29 03:00"), True),
        ("purchases", "p4", "missing", at("2025-12-22 23:59:59.999999"), False),
        ("reviews", "r2", "deleted", at("2025-09-30"), False),
    ]


def test_purchase_moved_to_another_month_appears_in_both_months(audit):
    assert audit("reconcile_revenue") == [
        ("2025-09", "USD", 0, 17, 0, 7, -10),
        ("2025-10", "USD", 12, 0, 0, 0, 12),
        ("2025-12", "USD", 5, 0, 5, 0, 0),
        ("2025-12", "usd", 1, 0, 1, 0, 0),
    ]


def test_longer_lookback_windows_repair_more_rows(audit):
    rows = audit("lookback_tradeoff")
    assert len(rows) == 18
    assert sorted(row[1:] for row in rows if row[0] == "purchases") == [
        (1, 0, 0, 0, 3),
        (7, 1, 1, 0, 2),
        (14, 2, 2, 0, 1),
        (30, 2, 2, 0, 1),
        (90, 2, 2, 0, 1),
        (365, 3, 2, 1, 0),
    ]


def test_load_history_classifies_rows_as_duplicate_new_changed_or_unchanged(audit):
    assert audit("load_run_history") == [
        ("game_sessions", C, 2, 0, 2, 0, 0),
        ("purchases", A, 2, 1, 1, 0, 0),
        ("purchases", B, 2, 0, 1, 0, 1),
        ("reviews", B, 1, 0, 1, 0, 0),
        ("reviews", C, 2, 0, 1, 1, 0),
        ("users", A, 3, 1, 2, 0, 0),
        ("users", B, 1, 0, 0, 1, 0),
        ("users", C, 2, 0, 0, 2, 0),
    ]


def test_runs_one_week_apart_leave_no_gap_and_gap_start_is_exclusive(audit):
    missing_counts = {"game_sessions": 0, "purchases": 1, "reviews": 0}
    assert audit("load_coverage_gaps") == [
        (name, B, at("2025-12-23"), count, count)
        for name, count in missing_counts.items()
    ]


def test_latency_is_measured_to_first_load(audit):
    assert audit("load_latency") == [
        ("game_sessions", "2025-12", 2, 18, 24),
        ("purchases", "2025-09", 2, 18, 24),
        ("reviews", "2025-09", 2, (8 + 91) * 24 / 2, 91 * 24),
    ]


def test_snapshot_diff_is_case_sensitive_and_marks_reappearing_user_as_added(audit):
    assert audit("user_snapshot_changes") == [
        (B, "u1", "changed", "ash", "ash", "DE", "de"),
        (B, "u2", "removed", "birch", None, "", None),
        (C, "u1", "changed", "ash", "ash", "de", "DE"),
        (C, "u2", "added", None, "ash", None, ""),
    ]


def test_country_history_starts_new_period_on_revert_and_ignores_snapshot_gaps(audit):
    expected_periods = [
        ("u1", A, B, "DE", 1),
        ("u1", B, C, "de", 1),
        ("u1", C, None, "DE", 1),
        ("u2", A, None, "", 2),
    ]
    assert audit("user_country_history") == expected_periods


def test_point_in_time_mart_includes_load_at_as_of_timestamp(audit):
    assert audit("reviews_mart_as_of") == [
        ("r1", date(2025, 9, 23), "g1", "Racing", "u1", "de", 4, 0, B)
    ]


def test_column_profile_distinguishes_nulls_from_blanks(audit):
    profile = {row[:2]: row[2:] for row in audit("profile_raw_columns")}
    assert len(profile) == 23
    assert profile["raw_users", "country"] == (2, 0, 1, 2, 1)
    assert profile["raw_users", "username"] == (2, 0, 0, 1, 2)
    assert profile["raw_game_sessions", "ended_at"] == (2, 1, 0, 1, 1)
    assert profile["raw_reviews", "is_positive"] == (2, 0, 0, 1, 2)
