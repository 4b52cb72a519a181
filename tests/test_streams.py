"""Tests that streams match their reference queries regardless of arrival order or mid-batch failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ludomart.defaults import NEXT_SINCE
from ludomart.schemas import LOADED_AT, PURCHASES, SESSIONS
from ludomart.sources.files import Folder
from ludomart.streaming.catalog import STREAMS
from ludomart.streaming.runner import Landing
from ludomart.trials import streams as trials
from tests.shops import SMALL_SHOP
from tests.support import (
    SCHEMAS,
    assert_frames_equal,
    at,
    data_folder,
    run_sql,
    to_sorted_tuples,
    work_done,
    write_rows,
)

# Maps each stream to the trial function that produces its result and to its source tables.
STREAM_CASES = {
    "sessions_mart": (trials.stream_sessions_mart, ["raw_game_sessions"]),
    "daily_revenue": (trials.stream_daily_revenue, ["raw_purchases"]),
    "game_ratings": (trials.stream_game_ratings, ["raw_reviews"]),
    "request_monitor": (trials.stream_request_monitor, ["insert_requests"]),
    "play_visits": (trials.stream_play_visits, ["game_sessions"]),
    "first_plays": (trials.stream_purchase_first_play, ["purchases", "game_sessions"]),
}


def interrupt_after_first_write(stream) -> None:
    """Fail the stream after its first table commit, before Spark commits the micro-batch to the checkpoint."""
    original_add_text = Folder.add_text

    def add_text_then_fail(folder: Folder, name: str, text: str) -> None:
        original_add_text(folder, name, text)
        raise OSError("made-up outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(Folder, "add_text", add_text_then_fail)
        stream.catch_up()


@pytest.mark.parametrize(
    ("name", "measure"), [("daily_revenue", "revenue"), ("game_ratings", "avg_rating")]
)
def test_keeps_latest_version_using_native_state_operator(
    spark, shop_with, tmp_path, name, measure
):
    (source,), shop, results = STREAM_CASES[name][1], shop_with(), []
    for batch_number, days in enumerate([[2], [3, 5], [4], [5], [1, 6]]):
        versions = [
            {"_loaded_at": f"2026-02-0{day}", "price_paid": f"{day}.00", "rating": day}
            for day in days
        ]
        write_rows(
            tmp_path / source / f"{batch_number}.parquet",
            SCHEMAS[source],
            [make_january_event("a", 0) | v for v in versions],
        )
        stream = STREAMS[name](shop, Landing(spark, str(tmp_path)))
        query = stream.start()
        query.awaitTermination()
        assert [state.operatorName for state in query.lastProgress.stateOperators] == [
            "stateStoreSave"
        ]
        results += to_sorted_tuples(stream.result().select(measure))
    assert results == [(2,), (5,), (5,), (5,), (6,)]


def test_each_batch_loads_to_raw_exactly_once_with_single_timestamp(
    spark, shop_with, tmp_path
):
    shop = shop_with()
    landing = Landing(spark, str(tmp_path), batch_bytes=1)
    purchases = SMALL_SHOP["purchases"]
    write_rows(tmp_path / "purchases" / "a.parquet", PURCHASES.schema, purchases[:2])
    write_rows(tmp_path / "purchases" / "b.parquet", PURCHASES.schema, purchases[2:])
    interrupt_after_first_write(STREAMS["load_purchases"](shop, landing))
    assert shop.history(PURCHASES).count() == 2

    for _ in range(2):
        STREAMS["load_purchases"](shop, landing).catch_up()
    assert to_sorted_tuples(
        shop.history(PURCHASES).drop(LOADED_AT)
    ) == to_sorted_tuples(shop.live(PURCHASES))
    assert [
        count
        for _, count in to_sorted_tuples(
            shop.history(PURCHASES).groupBy(LOADED_AT).count()
        )
    ] == [2, 2]


def test_streaming_load_filters_to_load_window(spark):
    data_dir = data_folder("sf0.01")
    expected = run_sql(
        data_dir, f"SELECT * FROM purchases WHERE purchased_at >= '{NEXT_SINCE}'"
    )
    assert_frames_equal(
        trials.stream_load_purchases(spark, data_dir).dropna().drop(LOADED_AT), expected
    )


def test_late_session_merges_visits_across_months(spark, shop_with, tmp_path):
    def ingest_and_get_visits(*sessions: tuple) -> list[tuple]:
        write_rows(
            tmp_path / "game_sessions" / f"{sessions[0][0]}.parquet",
            SESSIONS.schema,
            sessions,
        )
        stream = STREAMS["play_visits"](shop_with(), Landing(spark, str(tmp_path)))
        stream.catch_up()
        return to_sorted_tuples(stream.result())

    first_session = ("a", "u1", "g1", "2024-01-31 23:00", "2024-01-31 23:45", 45)
    last_session = ("c", "u1", "g1", "2024-02-01 00:45", "2024-03-02", 43155)
    assert len(ingest_and_get_visits(first_session, last_session)) == 2
    late_session = ("b", "u1", "g2", "2024-02-01 00:15", None, None)
    assert ingest_and_get_visits(late_session) == [
        ("u1", at("2024-01-31 23:00"), at("2024-03-02"), 3, 2)
    ]


def make_january_event(event_id: str, index: int) -> dict:
    """Build a January 2026 record that can be used as a session, purchase or review."""
    timestamps = dict.fromkeys(
        ("started_at", "purchased_at", "created_at"), f"2026-01-{index % 31 + 1:02d}"
    )
    defaults = {
        "duration_min": 0,
        "rating": 5,
        "is_positive": 1,
        "price_paid": "1.00",
        "_loaded_at": "2026-02-02",
    }
    return {
        "id": event_id,
        "user_id": f"u{index}",
        "game_id": f"g{index}",
        **timestamps,
        **defaults,
    }


@pytest.mark.parametrize("name", sorted(STREAM_CASES.keys() - {"request_monitor"}))
def test_single_row_batch_has_bounded_write_amplification(
    spark, shop_with, warehouse, tmp_path, name
):
    def ingest_and_count_written_rows(batch_name: str, indices: range) -> int:
        for source in STREAM_CASES[name][1]:
            rows = [
                make_january_event(f"{batch_name}{index}", index) for index in indices
            ]
            write_rows(
                tmp_path / source / f"{batch_name}.parquet", SCHEMAS[source], rows
            )
        old_files = set(Path(warehouse.root).rglob("*.parquet"))
        STREAMS[name](shop_with(), Landing(spark, str(tmp_path))).catch_up()
        return sum(
            pq.read_metadata(file).num_rows
            for file in set(Path(warehouse.root).rglob("*.parquet")) - old_files
        )

    assert ingest_and_count_written_rows("full", range(300)) > 0
    assert 1 <= ingest_and_count_written_rows("extra", range(1)) <= 4


def run_first_plays_batch(
    shop, landing_dir: Path, batch_name: str, purchases: list, sessions: list
):
    for source, rows in (("purchases", purchases), ("game_sessions", sessions)):
        write_rows(
            landing_dir / source / f"{batch_name}.parquet", SCHEMAS[source], rows
        )
    stream = STREAMS["first_plays"](shop, Landing(shop.spark, str(landing_dir)))
    stream.catch_up()
    return stream.result().select("id", "session_count", "first_played_at")


def test_first_plays_has_bounded_read_amplification(spark, shop_with, tmp_path):
    rows = [make_january_event(f"e{index}", index) for index in range(500)]
    with work_done(spark) as metrics:
        matches_df = run_first_plays_batch(shop_with(), tmp_path, "all", rows, rows)
    assert [count for _, count, _ in to_sorted_tuples(matches_df)] == [1] * 500
    assert 1000 <= metrics["rows_read"] < 8100


def test_first_plays_across_distant_months_with_nulls_and_duplicate_ids(
    shop_with, tmp_path
):
    def event(event_id: str, ts: str | None, user_id: str | None = "u1") -> dict:
        return {
            "id": event_id,
            "user_id": user_id,
            "game_id": "g1",
            "purchased_at": ts,
            "started_at": ts,
        }

    # Synthetic rows, including some that are deliberately invalid.
    purchases = [
        event("january", "2024-01-31 12:00"),
        event("april", "2024-04-15"),
        event("july", "2024-07-31 12:00"),
    ]
    invalid_rows = [
        event("timeless", None),
        event("ownerless", "2024-04-15", user_id=None),
    ]
    sessions = [event("s1", "2024-04-15 01:00"), event("s2", "2024-08-01 12:00")]
    run_first_plays_batch(
        shop_with(),
        tmp_path,
        "first",
        purchases + invalid_rows,
        sessions + invalid_rows,
    )

    late_sessions = [
        event("s3", "2024-02-01 12:00"),
        event("s3", "2024-02-01 12:00"),
        event("s4", "2024-07-31 12:00"),
    ]
    assert to_sorted_tuples(
        run_first_plays_batch(
            shop_with(), tmp_path, "late", purchases[:1], late_sessions
        )
    ) == [
        ("april", 1, at("2024-04-15 01:00")),
        ("january", 2, at("2024-02-01 12:00")),
        ("july", 2, at("2024-07-31 12:00")),
    ]
