"""Source schema constraints, enforced during admission and verified afterwards by the audits."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludomart.schemas import (
    DEVELOPERS,
    GAMES,
    GENRES,
    PURCHASES,
    REVIEWS,
    SESSIONS,
    USERS,
    Table,
)

LOWEST_RATING = 1
HIGHEST_RATING = 10


@dataclass(frozen=True)
class TableConstraints:
    """Named constraints for a table. As in SQL, a null violates no constraint other than ``required``."""

    required: tuple[str, ...]
    checks: dict[str, Callable[[], Column]] = field(default_factory=dict)
    unique: dict[str, tuple[str, ...]] = field(default_factory=dict)
    # Foreign keys: each column must reference an id in its parent table.
    parents: dict[str, tuple[str, Table]] = field(default_factory=dict)


_USER_GAME_UNIQUE_KEY = {"pair_unique": ("user_id", "game_id")}
_USER_GAME_FOREIGN_KEYS = {
    "user_exists": ("user_id", USERS),
    "game_exists": ("game_id", GAMES),
}

TABLE_CONSTRAINTS = {
    GENRES.name: TableConstraints(
        required=("name", "slug"),
        unique={"name_unique": ("name",), "slug_unique": ("slug",)},
    ),
    DEVELOPERS.name: TableConstraints(required=("name",)),
    GAMES.name: TableConstraints(
        required=(
            "title",
            "developer_id",
            "genre_id",
            "price",
            "platform",
            "is_active",
            "created_at",
            "updated_at",
        ),
        parents={
            "developer_exists": ("developer_id", DEVELOPERS),
            "genre_exists": ("genre_id", GENRES),
        },
    ),
    USERS.name: TableConstraints(
        required=("username", "email", "balance", "registered_at"),
        unique={"username_unique": ("username",), "email_unique": ("email",)},
    ),
    PURCHASES.name: TableConstraints(
        required=(
            "user_id",
            "game_id",
            "price_paid",
            "discount_pct",
            "currency",
            "purchased_at",
        ),
        checks={"discount_range": lambda: F.col("discount_pct").between(0, 100)},
        unique=_USER_GAME_UNIQUE_KEY,
        parents=_USER_GAME_FOREIGN_KEYS,
    ),
    REVIEWS.name: TableConstraints(
        required=("user_id", "game_id", "rating", "is_positive", "created_at"),
        checks={
            "rating_range": lambda: F.col("rating").between(
                LOWEST_RATING, HIGHEST_RATING
            )
        },
        unique=_USER_GAME_UNIQUE_KEY,
        parents=_USER_GAME_FOREIGN_KEYS,
    ),
    SESSIONS.name: TableConstraints(
        required=("user_id", "game_id", "started_at"),
        checks={"end_after_start": lambda: F.col("ended_at") > F.col("started_at")},
        parents=_USER_GAME_FOREIGN_KEYS,
    ),
}
