"""Tests for mart and raw table maintenance."""

from datetime import timedelta

from ludomart import open_shop
from ludomart.plans.load import Run, load_table
from ludomart.plans.maintenance import compact, remove_deleted, roll_back
from ludomart.plans.updates import restate_mart, update_marts
from ludomart.schemas import PURCHASES, SESSIONS, TABLES
from ludomart.trials.updates import roll_back_load_run
from tests.shops import RUN_TIME, SMALL_SHOP
from tests.support import at, to_sorted_tuples, work_done, write_export

HISTORY_START = "2024-01-01"
NEXT_RUN_TIME = RUN_TIME + timedelta(days=1)


def make_raw_purchase(
    purchase_id, purchased_at, loaded_at=RUN_TIME, user="u1", game="g1"
) -> tuple:
    return purchase_id, user, game, "1.00", 0, "USD", purchased_at, loaded_at


def test_rollback_limits_fact_table_scans(spark, tmp_path):
    purchases = [make_raw_purchase(f"p{i}", "2024-01-05") for i in range(1000)]
    folder = write_export(
        tmp_path,
        raw_purchases=[
            *purchases,
            make_raw_purchase("bad", "2024-03-11", NEXT_RUN_TIME),
        ],
    )
    shop = open_shop(spark, folder, catalog_history=True).sandbox(*TABLES)
    compact(shop, PURCHASES)

    with work_done(spark) as metrics:
        monthly_summary = to_sorted_tuples(
            roll_back_load_run(spark, shop, NEXT_RUN_TIME).drop("mart")
        )
    assert monthly_summary == [
        ("2024-01", 1000, 1000, 1000, 0, 0),
        ("2024-03", 1, 0, 0, 1, 0),
    ]
    # Two scans of raw (mart build, previous versions) and two of the mart (stale attributes, totals).
    assert 4000 <= metrics["rows_read"] < 4100


def test_rollback_handles_partition_changes_duplicates_and_nulls(spark, tmp_path):
    # Synthetic rows, some intentionally malformed. A user and a game share the id "x".
    purchases = [
        make_raw_purchase("moved", "2024-01-05"),
        *[make_raw_purchase("moved", "2024-02-05", NEXT_RUN_TIME)] * 2,
        make_raw_purchase("outranked", "2024-02-05", NEXT_RUN_TIME),
        make_raw_purchase("outranked", "2024-03-05", NEXT_RUN_TIME + timedelta(days=1)),
        make_raw_purchase("unstamped", "2024-04-05", None),
        make_raw_purchase("ownerless", "2024-05-05", user=None, game=None),
        make_raw_purchase(None, "2024-06-05", user="x"),
        make_raw_purchase("retitled", "2024-07-05", game="x"),
        *[make_raw_purchase("both", "2024-07-05", user="x", game="x")] * 2,
        make_raw_purchase("timeless", None),
    ]
    users = [
        ("x", "ash", None, "2024-01-01", RUN_TIME),
        ("x", "ash", "PT", "2024-01-01", NEXT_RUN_TIME),
    ]
    games = [
        {"id": "x", "title": None, "_loaded_at": RUN_TIME},
        {"id": "x", "title": "???", "_loaded_at": NEXT_RUN_TIME},
    ]
    folder = write_export(
        tmp_path, raw_purchases=purchases, raw_users=users, raw_games=games
    )

    assert {
        month: counts
        for _, month, *counts in to_sorted_tuples(
            roll_back_load_run(spark, folder, NEXT_RUN_TIME)
        )
    } == {
        "2024-01": [0, 1, 1, 0, 0],
        "2024-02": [1, 0, 0, 0, 1],
        "2024-03": [1, 1, 1, 0, 0],
        "2024-04": [1, 0, 0, 1, 0],
        "2024-05": [1, 1, 1, 0, 0],
        "2024-06": [1, 1, 1, 0, 1],
        "2024-07": [2, 2, 2, 0, 2],
        None: [1, 1, 1, 0, 0],
    }


def test_compaction_keeps_latest_version_without_merging_columns(shop_with, warehouse):
    load_table(shop_with(), SESSIONS, Run.at(RUN_TIME, HISTORY_START))
    shop = shop_with(game_sessions=[("s1", "u1", "g1", "2024-01-01", None, None)])
    load_table(shop, SESSIONS, Run.at(NEXT_RUN_TIME, HISTORY_START))

    assert [compact(shop, SESSIONS), compact(shop, SESSIONS)] == [3, 3]
    assert to_sorted_tuples(shop.history(SESSIONS))[0] == (
        "s1",
        "u1",
        "g1",
        at("2024-01-01"),
        None,
        0,
        NEXT_RUN_TIME,
    )
    assert warehouse.raw(SESSIONS).months() == ["2024-01", "2024-02", "2024-03"]


def test_delete_removes_versions_from_all_affected_partitions(shop_with, warehouse):
    load_table(shop_with(), PURCHASES, Run.at(RUN_TIME, HISTORY_START))
    load_table(
        shop_with(purchases=[("p4", "u1", "g2", "7.00", 0, "USD", "2024-03-31")]),
        PURCHASES,
        Run.at(NEXT_RUN_TIME),
    )
    raw = warehouse.raw(PURCHASES)
    january_folder = raw.folders()[0]
    shop = shop_with(purchases=SMALL_SHOP["purchases"][:3])

    assert to_sorted_tuples(
        remove_deleted(shop, PURCHASES).select("id", "versions")
    ) == [("p4", 2)]
    assert to_sorted_tuples(raw.read().select("id")) == [("p1",), ("p2",), ("p3",)]
    folders = raw.folders()
    assert january_folder in folders
    assert remove_deleted(shop, PURCHASES).isEmpty() and raw.folders() == folders
