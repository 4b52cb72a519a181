"""Approximate reports stay within their error bounds, even once their sketches reach capacity."""

import random
from datetime import timedelta
from itertools import combinations

import pytest

from ludomart.reports import estimates
from tests.support import at, run_sql, to_sorted_tuples, write_export

ENRICHED_FACTS_SQL = """
    SELECT s.*, strftime(started_at, '%Y-%m') AS year_month, ge.id AS genre_id, coalesce(ge.name, '') AS genre_name
    FROM {table} s
    LEFT JOIN games g ON g.id = s.game_id
    LEFT JOIN genres ge ON ge.id = g.genre_id
"""


@pytest.fixture(scope="module")
def crowded_export(tmp_path_factory) -> str:
    """Export one month of sessions with a few hot keys and far more distinct players than any sketch retains."""
    rng, sessions = random.Random(1), []
    for i in range(200_000):
        user = int(rng.paretovariate(0.7)) if i % 3 == 0 else rng.randrange(300_000)
        start = at("2025-03-01") + timedelta(seconds=i)
        minutes = int(rng.lognormvariate(4, 1.5))
        sessions.append(
            (f"s{i}", f"u{user}", f"g{rng.randrange(4)}", start, start, minutes)
        )
    return write_export(
        tmp_path_factory.mktemp("crowded"),
        genres=[(i, f"Genre {i}", str(i)) for i in range(3)],
        games=[{"id": f"g{i}", "genre_id": i % 3} for i in range(4)],
        game_sessions=sessions,
        raw_game_sessions=[(*session, "2025-04-01") for session in sessions],
    )


@pytest.fixture(params=["crowded_export", "awkward_export", "empty_export"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_enriched_facts(folder: str, table: str = "game_sessions"):
    return run_sql(folder, ENRICHED_FACTS_SQL.format(table=table)).to_pandas()


def within_tolerance(expected: int, total: int):
    return pytest.approx(expected, abs=max(2, 0.05 * total))


def test_active_players(spark, folder):
    sessions = read_enriched_facts(folder, "raw_game_sessions")
    exact = sessions.groupby(["genre_name", "year_month"]).user_id.nunique().to_dict()
    exact |= {
        (genre, "all"): count
        for genre, count in sessions.groupby("genre_name").user_id.nunique().items()
    }
    estimated = {
        row[:2]: row[2]
        for row in to_sorted_tuples(estimates.approx_active_players(spark, folder))
    }
    assert estimated == {
        group: within_tolerance(count, count) for group, count in exact.items()
    }


def test_genre_overlap(spark, folder):
    players = read_enriched_facts(folder).groupby("genre_id").user_id.agg(set).to_dict()
    expected = []
    for a, b in combinations(sorted(players), 2):
        union = len(players[a] | players[b])
        expected.append(
            (
                a,
                b,
                within_tolerance(union, union),
                within_tolerance(len(players[a] & players[b]), union),
            )
        )
    assert (
        sorted(to_sorted_tuples(estimates.approx_genre_overlap(spark, folder)))
        == expected
    )


def test_session_quantiles(spark, folder):
    closed_sessions = read_enriched_facts(folder).dropna(
        subset=["ended_at", "duration_min"]
    )
    groups = dict(
        iter(closed_sessions.groupby(["genre_name", "year_month"]).duration_min)
    )
    for genre, month, count, *values in to_sorted_tuples(
        estimates.approx_session_quantiles(spark, folder)
    ):
        minutes = groups.pop((genre, month))
        assert count == len(minutes) and set(values) <= set(minutes)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert (
                (minutes < value).mean() - 0.005
                <= quantile
                <= (minutes <= value).mean() + 0.005
            )
    assert not groups


def test_heavy_keys(spark, folder):
    heavy_hitters = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(estimates.approx_heavy_keys(spark, folder))
    }
    for month, sessions in read_enriched_facts(folder).groupby("year_month"):
        total = len(sessions)
        for key_type in ("game", "user"):
            for key, count in sessions[f"{key_type}_id"].value_counts().items():
                if estimate := heavy_hitters.pop((month, key_type, key), None):
                    assert count >= 0.001 * total and estimate == (
                        pytest.approx(count, abs=0.001 * total),
                        total,
                    )
                else:
                    assert count < 0.002 * total
    assert not heavy_hitters
