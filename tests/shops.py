"""Two shop datasets for tests. All names, addresses and invalid values are synthetic."""

import random
from datetime import timedelta

from tests.support import at

RUN_TIME = at("2024-03-12 03:00")

# Small enough to compute every expected result by hand.
SMALL_SHOP = {
    "genres": [(1, "Racing", "racing"), (2, "Puzzle", "puzzle")],
    "developers": [
        ("d1", "Tin Owl", "FI", "1969-05-01"),
        ("d2", "Moss & Ivy", None, None),
    ],
    "games": [
        (
            "g1",
            "Gravel Cup",
            "d1",
            1,
            "20.00",
            "2023-01-01",
            ["windows", "mac"],
            True,
            "2023-01-01",
            "2023-06-01",
        ),
        ("g2", " Knots ", "d2", 2, "5.50", None, [], False, "2023-01-01", "2023-07-01"),
        (
            "g3",
            "Stray",
            "gone",
            9,
            "0.00",
            None,
            ["Windows", None],
            True,
            "2023-01-01",
            "2023-08-01",
        ),
    ],
    "users": [
        ("u1", "ash", "ash@example.test", "NA", "12.00", "2024-01-01"),
        ("u2", "birch", "birch@example.test", None, "-1.00", "2024-02-01"),
    ],
    "purchases": [
        ("p1", "u1", "g1", "19.99", 0, "USD", "2024-01-31 23:59:59.999999"),
        ("p2", "u2", "g2", "4.10", 25, "usd", "2024-03-05 02:59:59.999999"),
        ("p3", "u1", "g3", "0.00", 100, "EUR", "2024-03-05 03:00"),
        ("p4", "nobody", "nothing", "7.00", 0, "USD", "2024-04-01"),
    ],
    "reviews": [
        ("r1", "u1", "g1", 9, "Grips well", False, "2024-02-01"),
        ("r2", "u2", "g2", 2, None, True, "2024-03-10"),
    ],
    "game_sessions": [
        ("s1", "u1", "g1", "2024-02-29 23:30", "2024-03-01 00:30", 60),
        ("s2", "u1", "g1", "2024-02-29 10:00", "2024-02-29 11:00", 60),
        ("s3", "u2", "g2", "2024-03-11 20:00", None, None),
    ],
}

# Timestamps at day and month boundaries, DST transitions and the queries' default bounds.
_BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "2024-12-31 23:30",
        "2025-01-01",
        "2025-03-09 10:00",
        "2025-06-15",
        "2025-08-01",
        "2025-08-11",
        "2025-11-01",
        "2025-12-01",
        "2025-12-29 03:00",
        "2026-01-01",
    )
]
_TIME_OFFSETS = [timedelta(microseconds=n) for n in (-1, 0, 0, 1)] + [
    timedelta(minutes=n) for n in (30, 31, 60, 1440, 4000)
]
_LOAD_TIMESTAMPS = [
    at(text)
    for text in (
        "2025-03-01",
        "2025-03-08",
        "2025-08-01",
        "2025-10-01",
        "2025-10-08 00:00:00.000001",
    )
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate tables with ties, duplicates, orphans and constraint violations, skewed toward one user and one game."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return (
            choice(_BOUNDARY_TIMESTAMPS) + choice(_TIME_OFFSETS) + choice(_TIME_OFFSETS)
        )

    def skewed_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def make_user() -> dict:
        country = choice(["DE", "de", "NA", "", None])
        return {
            "username": skewed_key("name", 30),
            "email": skewed_key("mail", 30),
            "country": country,
            "registered_at": random_timestamp(),
        }

    def make_foreign_keys() -> dict:
        return {"user_id": skewed_key("u", 24), "game_id": skewed_key("g", 18)}

    def make_purchase() -> dict:
        price = choice(["0.00", "9.99", "-3.00", "999999.99"])
        discount = choice([0, 50, 100, 101, -1])
        currency = choice(["USD", "USD", "usd", ""])
        return make_foreign_keys() | {
            "price_paid": price,
            "discount_pct": discount,
            "currency": currency,
            "purchased_at": random_timestamp(),
        }

    def make_review() -> dict:
        body = choice([None, "", " \n", "Good fun", "not good", "плохо", "!!!"])
        rating = rng.randrange(12)
        return make_foreign_keys() | {
            "rating": rating,
            "body": body,
            "is_positive": choice([True, False]),
            "created_at": random_timestamp(),
        }

    def make_session() -> dict:
        start = random_timestamp()
        end = choice([None, *(start + offset for offset in _TIME_OFFSETS)])
        return make_foreign_keys() | {
            "started_at": start,
            "ended_at": end,
            "duration_min": choice([None, 0, -5, 30, 2**31 - 1]),
        }

    def make_game(index: int) -> tuple:
        platforms = rng.choices(
            ["windows", "Windows", "mac", "", None], k=rng.randrange(4)
        )
        attributes = (
            choice(["Same", " Same", "游戏", ""]),
            skewed_key("d", 4),
            rng.randrange(1, 6),
            "1.00",
            None,
        )
        return (
            f"g{index}",
            *attributes,
            platforms,
            index % 5 != 1,
            random_timestamp(),
            random_timestamp(),
        )

    def make_insert_request(request_id: int) -> dict:
        timestamps = [
            None,
            "2026-01-05 09:15:00",
            "2026-01-05 14:47:30+05:30",
            "2026-02-30 00:00:00",
            "2026-01-05",
        ]
        return {
            "request_id": request_id,
            "received_at": random_timestamp(),
            "target": choice(
                ["purchases", "reviews", "game_sessions", "users"] * 3
                + ["Users", "games", "", None]
            ),
            "user_id": choice(
                [skewed_key("u", 24), skewed_key("u", 24), skewed_key("U", 24), None]
            ),
            "game_id": choice([skewed_key("g", 18)] * 5 + [None]),
            "price_paid": choice(
                ["5", "0.005", "-1.995", "999999.994", "999999.995", "1e2", None]
            ),
            "discount_pct": choice([None, None, "007", "100", "101"]),
            "currency": choice([None, "eur", "", "EURO"]),
            "rating": choice(["1", "010", "7", "0", " 5", None]),
            "is_positive": choice([None, "T", "fAlse", "yes"]),
            "event_at": choice(timestamps[:3] + timestamps),
            "ended_at": choice(timestamps),
            "username": choice([skewed_key("name", 60)] * 5 + [None]),
            "email": skewed_key("mail", 60),
        }

    def to_raw_row(row: dict) -> dict:
        filled = {
            "country": row.get("country") or "",
            "duration_min": row.get("duration_min") or 0,
        }
        return row | filled | {"is_positive": int(row.get("is_positive", 0))}

    insert_requests = [make_insert_request(request_id) for request_id in range(400)]
    tables = {
        "genres": [
            (1, "Indie", "a"),
            (2, "indie", "b"),
            (3, "", "c"),
            (4, "*", "d"),
            (7, "Unused", "e"),
        ],
        "developers": [
            ("d0", "Twin", None, None),
            ("d1", "Twin", "se", "1970-01-01"),
            ("d2", "", "US", "1899-12-31"),
        ],
        "games": [make_game(index) for index in range(16)],
        "insert_requests": insert_requests
        + rng.choices(insert_requests, k=50)
        + insert_requests[:1] * 200,
    }
    row_factories = {
        "users": make_user,
        "purchases": make_purchase,
        "reviews": make_review,
        "game_sessions": make_session,
    }
    for name, make_row in row_factories.items():
        source_rows, raw_rows = [], []
        for index in range(22 if name == "users" else 240):
            fixed_fields = {"id": f"{name[0]}{index}", "balance": "0.00"}
            row = make_row() | fixed_fields
            for loaded_at in sorted(rng.sample(_LOAD_TIMESTAMPS, rng.randrange(5))):
                raw_rows += [to_raw_row(row) | {"_loaded_at": loaded_at}] * choice(
                    [1, 1, 2]
                )
                row = choice([row, make_row() | fixed_fields])
            source_rows += choice([[row]] * 6 + [[]])
        raw_rows += raw_rows[:1] * (len(raw_rows) // 2)
        tables |= {
            name: source_rows,
            f"raw_{name}": rng.sample(raw_rows, len(raw_rows)),
        }

    def make_catalog_request(request_id: int) -> dict:
        dates = [None, "1899-12-31", "2024-02-29", "2025-02-29", ""]
        timestamps = [
            None,
            None,
            "2026-01-05 09:15:00",
            "2026-01-05 14:47:30-05:30",
            "2026-01-05",
        ]
        payload = {
            "name": choice(["Twin", "", None]),
            "country": choice([None, "", "日本", "SWE"]),
            "founded_at": choice(dates),
        }
        payload |= {
            "title": choice(["Same", "", " x", None]),
            "developer_id": choice(["d0", "D1", "d2", "d9", None]),
        }
        payload |= {
            "genre_id": choice([1, 2, 3, 9, None]),
            "price": choice(["5", "-1.995", "0.004", "999999.995", None]),
        }
        payload |= {
            "platform": choice([None, [], ["mac", None, "mac"]]),
            "is_active": choice([None, None, "F", "tRue", "1"]),
        }
        payload |= {
            "release_date": choice(dates[:3] + dates),
            "created_at": choice(timestamps),
            "updated_at": choice(timestamps),
        }
        targets = ["games"] * 4 + ["developers", ""]
        return payload | {
            "request_id": request_id,
            "received_at": random_timestamp(),
            "target": choice(targets),
        }

    def make_snapshots(ids: list, make_values) -> list[tuple]:
        versions = (
            (key, loaded_at)
            for key in ids
            for loaded_at in rng.sample(_LOAD_TIMESTAMPS, rng.randrange(4))
        )
        return [
            row
            for key, loaded_at in versions
            for row in [(key, *make_values(), loaded_at)] * choice([1, 1, 2])
        ]

    def make_raw_game_values() -> tuple:
        _, *attributes, _, platforms, _, _, updated_at = make_game(0)
        return *attributes, platforms, 1, updated_at

    catalog_requests = [make_catalog_request(request_id) for request_id in range(400)]
    return tables | {
        "catalog_requests": catalog_requests + catalog_requests[:50],
        "raw_genres": make_snapshots(
            [1, 2, 3, 4, 5], lambda: (choice(["Indie", "indie", ""]), "slug")
        ),
        "raw_developers": make_snapshots(
            ["d0", "d1", "d2", "d3"],
            lambda: (choice(["Twin", "Twin "]), "", "1970-01-01"),
        ),
        "raw_games": make_snapshots(
            [f"g{index}" for index in range(18)], make_raw_game_values
        ),
    }
