"""Tests for parsing and validating insert requests. All addresses and malformed values are synthetic."""

import random
import uuid
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ludomart import open_shop
from ludomart.functions.parsing import (
    parse_amount,
    parse_boolean,
    parse_code,
    parse_integer,
    parse_time,
)
from ludomart.functions.times import duration_minutes
from ludomart.operators.matching import resolve_key_conflicts
from ludomart.plans.admission import admit
from ludomart.plans.load import Run, load_table
from ludomart.schemas import DEVELOPERS, GAMES, PRICE, PURCHASES, REQUESTS, USERS
from ludomart.trials.inserts import admit_then_load, admit_users
from tests.support import at, data_folder, to_records, settings, to_sorted_tuples

PARSER_CASES = {
    "amount": (
        lambda text: parse_amount(text, PRICE),
        {
            "5": Decimal("5.00"),
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "0.004" + "9" * 60: Decimal("0.00"),
            "0" * 60 + "999999.994": Decimal("999999.99"),
        },
        [
            "",
            " 5",
            "5\n",
            "+5",
            ".5",
            "5.",
            "1e2",
            "1,5",
            "NaN",
            "٥",
            "999999.995",
            "9" * 60,
        ],
    ),
    "integer": (
        parse_integer,
        {"0" * 40 + "7": 7, "-0": 0, "-12": -12},
        ["", "7.0", "+7", "7 ", "７", "40000"],
    ),
    "boolean": (
        parse_boolean,
        {"TRUE": True, "t": True, "False": False, "F": False},
        ["", "yes", "1", "t\n", "falſe"],
    ),
    "code": (
        lambda text: parse_code(text, 2),
        {"": "", "d": "d", "日本": "日本", "😀😀": "😀😀"},
        ["DEU", "DE "],
    ),
    "time": (
        parse_time,
        {
            "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
            "2025-03-09 02:30:00": at("2025-03-09 02:30"),
            "2026-01-05 09:15:00+05:30": at("2026-01-05 03:45"),
            "2026-01-05 23:45:00-00:30": at("2026-01-06 00:15"),
        },
        [
            "2025-02-29 00:00:00",
            "2026-01-05 24:00:00",
            "2026-01-05 09:15:60",
            "2026-01-05T09:15:00",
            "2026-01-05 09:15:00Z",
            "2026-01-05 09:15:00.5",
            "2026-01-05 09:15:00+05:60",
            "2026-01-05",
            "now",
        ],
    ),
}


@pytest.mark.parametrize("kind", PARSER_CASES)
def test_parsers_accept_only_valid_input(spark, kind):
    parse, valid_cases, invalid_inputs = PARSER_CASES[kind]
    input_df = spark.createDataFrame(
        [(text,) for text in (*valid_cases, *invalid_inputs)], "text string"
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert dict(
            to_sorted_tuples(input_df.select("text", parse(F.col("text"))))
        ) == valid_cases | dict.fromkeys(invalid_inputs)


def test_duration_minutes_rounds_half_up(spark):
    seconds_df = spark.createDataFrame(
        [(29,), (30,), (89,), (150,), (None,)], "seconds long"
    )
    minutes = duration_minutes(
        F.timestamp_seconds(F.lit(0)), F.timestamp_seconds("seconds")
    )
    assert dict(to_sorted_tuples(seconds_df.select("seconds", minutes))) == {
        29: 0,
        30: 1,
        89: 1,
        150: 3,
        None: None,
    }


def make_requests(target: str, *payloads: dict) -> list[dict]:
    defaults = {"received_at": "2024-03-13", "target": target}
    return [
        {"request_id": request_id, **defaults, **payload}
        for request_id, payload in enumerate(payloads)
    ]


def test_users_get_defaults_and_rejected_requests_do_not_reserve_keys(spark, shop_with):
    requests = make_requests(
        "users",
        {"username": "ash", "email": "a@example.test"},
        {"username": "elm", "email": "a@example.test", "country": "DEU"},
        {"username": "elm", "email": "a@example.test", "balance": "99999999.995"},
        {"username": "elm"},
        {"username": "elm", "email": "a@example.test"},
        {"username": "elm", "email": ""},
        {
            "username": "Ash",
            "email": "",
            "country": "d",
            "balance": "-0.005",
            "event_at": "2024-03-01 00:00:00",
        },
        {"username": "fir", "email": "birch@example.test"},
    )
    results = to_sorted_tuples(
        admit_users(spark, shop_with(insert_requests=requests * 2))
    )

    expected_statuses = [
        "duplicate",
        "invalid",
        "invalid",
        "missing",
        "accepted",
        "duplicate",
        "accepted",
        "duplicate",
    ]
    assert [row[1] for row in results] == expected_statuses
    assert results[4][2:] == ("elm", None, Decimal("0.00"), at("2024-03-13"))
    assert results[5][2:] == (None, None, None, None)
    assert results[6][2:] == ("Ash", "d", Decimal("-0.01"), at("2024-03-01"))


def test_games_get_defaults_and_require_valid_foreign_keys(shop_with, warehouse):
    game = {"title": "Dune Hop", "developer_id": "D1", "genre_id": 2, "price": "3"}
    received_at = at("2024-03-13")
    requests = make_requests(
        "games",
        game,
        game
        | {
            "title": "Eel Run",
            "platform": ["mac", None],
            "is_active": "f",
            "release_date": "2024-02-29",
        },
        game | {"updated_at": "2024-03-01"},
        game | {"release_date": "2023-02-29"},
        game | {"genre_id": 9},
        game | {"title": None},
    )
    statuses = dict(
        to_sorted_tuples(
            admit(shop_with(catalog_requests=requests), GAMES).select(
                "request_id", "status"
            )
        )
    )

    assert list(statuses.values()) == [
        "accepted",
        "accepted",
        "invalid",
        "invalid",
        "orphan",
        "missing",
    ]
    assert to_sorted_tuples(
        warehouse.accepted(GAMES).read().drop("id", "request_id")
    ) == [
        (
            "Dune Hop",
            "d1",
            2,
            Decimal("3.00"),
            None,
            [],
            True,
            received_at,
            received_at,
        ),
        (
            "Eel Run",
            "d1",
            2,
            Decimal("3.00"),
            date(2024, 2, 29),
            ["mac", None],
            False,
            received_at,
            received_at,
        ),
    ]


def test_developer_requires_only_name(shop_with, warehouse):
    requests = make_requests(
        "developers",
        {"name": "Tin Owl"},
        {"name": "Reed", "founded_at": "1999"},
        {"country": "FI"},
    )
    admit(shop_with(catalog_requests=requests), DEVELOPERS)
    assert to_sorted_tuples(
        warehouse.accepted(DEVELOPERS).read().drop("id", "request_id")
    ) == [("Tin Owl", None, None)]


def admit_sequentially(
    requests, existing_usernames=(), existing_emails=()
) -> list[int]:
    existing_usernames = set(existing_usernames)
    existing_emails = set(existing_emails)
    accepted_ids = []
    for request_id, username, email in sorted(requests):
        if username not in existing_usernames and email not in existing_emails:
            existing_usernames.add(username)
            existing_emails.add(email)
            accepted_ids.append(request_id)
    return accepted_ids


def test_admit_users_matches_sequential_processing_on_sample_data(spark):
    shop = open_shop(spark, data_folder("sf0.01"))
    statuses = dict(
        to_sorted_tuples(admit_users(spark, shop).select("request_id", "status"))
    )
    requests = set(
        to_sorted_tuples(
            shop.live(REQUESTS)
            .filter("target = 'users'")
            .select("request_id", "username", "email")
        )
    )
    valid_requests = [
        request
        for request in requests
        if statuses[request[0]] in ("accepted", "duplicate")
    ]

    assert len(statuses) == len(requests)
    expected = admit_sequentially(
        valid_requests,
        *zip(*to_sorted_tuples(shop.live(USERS).select("username", "email"))),
    )
    assert (
        sorted(
            request_id
            for request_id, status in statuses.items()
            if status == "accepted"
        )
        == expected
    )


@pytest.mark.parametrize("block", [70, 1000])
def test_resolves_long_conflict_chain_with_hot_key(spark, block):
    rng = random.Random(3)
    chained_requests = [(3 * i, f"n{i // 2}", f"m{(i + 1) // 2}") for i in range(200)]
    hot_key_requests = [
        (3 * i + 1, "hot", f"m{rng.randrange(100)}") for i in range(200)
    ]
    random_requests = [
        (3 * i + 2, f"n{rng.randrange(150)}", f"m{rng.randrange(150)}")
        for i in range(0, 200, 10)
    ]
    requests = chained_requests + hot_key_requests + random_requests
    existing_df = spark.createDataFrame([("n7", "m40")] * 2, ["name", "mail"])
    requests_df = spark.createDataFrame(requests, ["n", "name", "mail"])
    accepted_df = resolve_key_conflicts(
        requests_df, existing_df, "n", [["name"], ["mail"]], block
    )
    assert sorted(row.n for row in accepted_df.collect()) == admit_sequentially(
        requests, ["n7"], ["m40"]
    )


def test_accepted_rows_get_new_ids_and_rejected_rows_are_quarantined_unchanged(
    shop_with, warehouse
):
    requests = make_requests(
        "purchases",
        {"user_id": "U2", "game_id": "g1", "price_paid": "1"},
        {"user_id": "u2", "game_id": "g3", "price_paid": "2", "currency": "eur"},
        {"user_id": "U2", "game_id": "G1", "price_paid": "03.0"},
        {"user_id": "u2 ", "game_id": "g1", "price_paid": "4"},
    )
    shop = shop_with(insert_requests=requests)
    admit(shop, PURCHASES)

    accepted_df = warehouse.accepted(PURCHASES).read().drop("request_id")
    assert accepted_df.schema == PURCHASES.schema
    assert len({uuid.UUID(row["id"]) for row in to_records(accepted_df)}) == 2
    assert to_sorted_tuples(accepted_df.drop("id")) == [
        ("u2", "g1", Decimal("1.00"), 0, "USD", at("2024-03-13")),
        ("u2", "g3", Decimal("2.00"), 0, "eur", at("2024-03-13")),
    ]
    rejected_df = (
        warehouse.quarantine(PURCHASES)
        .read()
        .select("request_id", "user_id", "price_paid", "status")
    )
    assert to_sorted_tuples(rejected_df) == [
        (2, "U2", "03.0", "duplicate"),
        (3, "u2 ", "4", "orphan"),
    ]


def test_admission_is_incremental_and_idempotent(shop_with, warehouse):
    purchase = {"user_id": "u2", "game_id": "g1", "price_paid": "1"}
    requests = make_requests(
        "purchases",
        purchase,
        purchase | {"price_paid": "x"},
        purchase,
        purchase | {"game_id": "g3"},
    )
    admit(shop_with(insert_requests=requests[1:3]), PURCHASES)
    (first_accepted_row,) = to_sorted_tuples(warehouse.accepted(PURCHASES).read())

    shop = shop_with(insert_requests=requests)
    assert to_sorted_tuples(admit(shop, PURCHASES).select("request_id", "status")) == [
        (0, "duplicate"),
        (3, "accepted"),
    ]
    accepted_rows = to_sorted_tuples(warehouse.accepted(PURCHASES).read())
    assert len(accepted_rows) == 2 and first_accepted_row in accepted_rows

    assert (
        admit(shop, PURCHASES).isEmpty()
        and to_sorted_tuples(warehouse.accepted(PURCHASES).read()) == accepted_rows
    )
    rejected_df = warehouse.quarantine(PURCHASES).read().select("request_id", "status")
    assert to_sorted_tuples(rejected_df) == [(0, "duplicate"), (1, "invalid")]
    load_table(shop, PURCHASES, Run.at("2024-03-14"))
    assert {row[0] for row in to_sorted_tuples(shop.history(PURCHASES))} == {
        "p4",
        *(row[0] for row in accepted_rows),
    }


def test_accepted_rows_are_loaded_into_raw_and_marts(spark, shop_with):
    early = "2026-01-05 08:29:59"
    late = "2026-01-05 08:30"
    foreign_keys = {"user_id": "u2", "game_id": "g1"}
    requests = make_requests(
        "purchases",
        foreign_keys | {"price_paid": "9", "received_at": late},
        foreign_keys | {"price_paid": "2.50", "received_at": early},
        foreign_keys
        | {
            "target": "reviews",
            "rating": "7",
            "received_at": late,
            "event_at": "2025-12-30 02:59:59",
        },
        foreign_keys | {"target": "reviews", "rating": "11", "received_at": early},
        {
            "target": "users",
            "username": "elm",
            "email": "elm@example.test",
            "received_at": early,
        },
    )
    assert to_sorted_tuples(
        admit_then_load(spark, shop_with(insert_requests=requests * 2))
    ) == [
        ("game_sessions", 0, 0, 0, 0, 0, 0),
        ("purchases", 1, 1, 1, 1, 1, Decimal("2.50")),
        ("reviews", 1, 1, 0, 0, 0, 0),
        ("users", 1, 0, 0, 3, 3, 0),
    ]
