"""Validate insert requests against the source schema's types, defaults and constraints, and quarantine failures.

A request gets the first status that applies:

* ``missing``: a required field without a default was omitted;
* ``invalid``: a field cannot be parsed as its type, or a value violates a check constraint;
* ``orphan``: the referenced user, game, developer or genre does not exist;
* ``duplicate``: an existing row, or an accepted request with a smaller ID, has the same unique key;
* ``accepted``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.functions.measures import any_of
from ludomart.functions.parsing import (
    parse_amount,
    parse_boolean,
    parse_code,
    parse_date,
    parse_integer,
    parse_time,
)
from ludomart.functions.times import duration_minutes, timestamp_literal
from ludomart.operators.joins import lookup_join, union_all
from ludomart.operators.matching import resolve_key_conflicts
from ludomart.rules import TABLE_CONSTRAINTS
from ludomart.schemas import (
    BALANCE,
    DEVELOPERS,
    GAMES,
    PRICE,
    PURCHASES,
    REVIEWS,
    SESSIONS,
    USERS,
    Table,
    get_request_table,
)
from ludomart.scratch import materialize, scratch_scope
from ludomart.session import run_concurrently
from ludomart.shop import Shop

ACCEPTED = "accepted"


@dataclass(frozen=True)
class RequestField:
    """Mapping from the request field ``sent`` to a table column, with a parser and an optional default."""

    sent: str
    parse: Callable[[Column], Column] = lambda text: text
    default: Callable[[], Column] | None = None

    def value(self) -> Column:
        raw = F.col(self.sent)
        return (
            F.when(raw.isNull(), self.default()).otherwise(self.parse(raw))
            if self.default
            else self.parse(raw)
        )


_USER_AND_GAME_FIELDS = {
    "user_id": RequestField("user_id", F.lower),
    "game_id": RequestField("game_id", F.lower),
}
_COUNTRY_FIELD = RequestField("country", lambda text: parse_code(text, 2))
_EVENT_TIME_FIELD = RequestField("event_at", parse_time, lambda: F.col("received_at"))

# The source schema's types and defaults, by table and column.
FIELDS = {
    PURCHASES.name: {
        **_USER_AND_GAME_FIELDS,
        "price_paid": RequestField(
            "price_paid", lambda text: parse_amount(text, PRICE)
        ),
        "discount_pct": RequestField("discount_pct", parse_integer, lambda: F.lit(0)),
        "currency": RequestField(
            "currency", lambda text: parse_code(text, 3), lambda: F.lit("USD")
        ),
        "purchased_at": _EVENT_TIME_FIELD,
    },
    REVIEWS.name: {
        **_USER_AND_GAME_FIELDS,
        "rating": RequestField("rating", parse_integer),
        "body": RequestField("body"),
        "is_positive": RequestField("is_positive", parse_boolean, lambda: F.lit(True)),
        "created_at": _EVENT_TIME_FIELD,
    },
    SESSIONS.name: {
        **_USER_AND_GAME_FIELDS,
        "started_at": _EVENT_TIME_FIELD,
        "ended_at": RequestField("ended_at", parse_time),
    },
    USERS.name: {
        "username": RequestField("username"),
        "email": RequestField("email"),
        "country": _COUNTRY_FIELD,
        "balance": RequestField(
            "balance", lambda text: parse_amount(text, BALANCE), lambda: F.lit(0)
        ),
        "registered_at": _EVENT_TIME_FIELD,
    },
    DEVELOPERS.name: {
        "name": RequestField("name"),
        "country": _COUNTRY_FIELD,
        "founded_at": RequestField("founded_at", parse_date),
    },
    GAMES.name: {
        "title": RequestField("title"),
        "developer_id": RequestField("developer_id", F.lower),
        "genre_id": RequestField("genre_id"),
        "price": RequestField("price", lambda text: parse_amount(text, PRICE)),
        "release_date": RequestField("release_date", parse_date),
        "platform": RequestField("platform", default=F.array),
        "is_active": RequestField("is_active", parse_boolean, lambda: F.lit(True)),
        "created_at": replace(_EVENT_TIME_FIELD, sent="created_at"),
        "updated_at": replace(_EVENT_TIME_FIELD, sent="updated_at"),
    },
}

# Columns that the source derives from other columns.
GENERATED_COLUMNS = {
    SESSIONS.name: {"duration_min": lambda: duration_minutes("started_at", "ended_at")}
}


def is_missing_required_field(table_name: str) -> Column:
    """Return a predicate matching requests for ``table_name`` that omit a required field with no default."""
    required_fields = [
        FIELDS[table_name][column] for column in TABLE_CONSTRAINTS[table_name].required
    ]
    return any_of(
        F.isnull(field.sent) for field in required_fields if field.default is None
    )


def _parse_requests(requests: DataFrame, table: Table) -> DataFrame:
    """Parse requests into the table's columns, setting ``status`` on those that fail field-level validation."""
    fields = FIELDS[table.name]
    parsed = requests.select(
        "request_id",
        F.struct(*requests.columns).alias("sent"),
        is_missing_required_field(table.name).alias("incomplete"),
        *(
            field.value().cast(table.schema[name].dataType).alias(name)
            for name, field in fields.items()
        ),
    ).withColumns(
        {
            name: build_expr()
            for name, build_expr in GENERATED_COLUMNS.get(table.name, {}).items()
        }
    )
    parse_failures = [
        F.col("sent")[field.sent].isNotNull() & F.col(name).isNull()
        for name, field in fields.items()
    ]
    check_violations = [
        ~check() for check in TABLE_CONSTRAINTS[table.name].checks.values()
    ]
    status = F.when(F.col("incomplete"), "missing").when(
        any_of(parse_failures + check_violations), "invalid"
    )
    return parsed.withColumn("status", status).drop("incomplete")


def _check_foreign_key(
    df: DataFrame, valid_keys: DataFrame, column: str, failure_status: str
) -> DataFrame:
    joined = lookup_join(
        df, valid_keys.select(column, F.lit(True).alias("found")), column
    )
    unmatched_status = F.when(F.col("found").isNull(), failure_status)
    return joined.withColumn("status", F.coalesce("status", unmatched_status)).drop(
        "found"
    )


def validate_requests(
    requests: DataFrame, table: Table, read_existing: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return one row per distinct request for ``table``, with its status, typed columns and raw payload (``sent``)."""
    constraints = TABLE_CONSTRAINTS[table.name]
    df = _parse_requests(
        requests.filter(F.col("target") == table.name).distinct(), table
    )
    for column, parent in constraints.parents.values():
        df = _check_foreign_key(
            df,
            read_existing(parent).select(F.col("id").alias(column)),
            column,
            "orphan",
        )
    if unique_keys := list(constraints.unique.values()):
        df = materialize(df)
        accepted_ids = resolve_key_conflicts(
            df.filter(F.isnull("status")),
            read_existing(table),
            "request_id",
            unique_keys,
        )
        df = _check_foreign_key(df, accepted_ids, "request_id", "duplicate")
    return df.withColumn("status", F.coalesce("status", F.lit(ACCEPTED)))


def admit(
    shop: Shop, table: Table, received_before: str | datetime | None = None
) -> DataFrame:
    """Validate the unprocessed requests for one table, then store and return the results.

    Accepted rows get a new UUID and become part of the source table: they count toward unique
    constraints, can be referenced by foreign keys, and are read by the next load. Results are append-only.
    A failure between the two appends leaves some requests unprocessed, and the next run gives them the
    same status.
    """
    accepted = shop.warehouse.accepted(table)
    quarantine = shop.warehouse.quarantine(table)
    processed_ids = union_all(
        sink.read().select("request_id") for sink in (accepted, quarantine)
    )
    pending = lookup_join(
        shop.live(get_request_table(table)),
        processed_ids,
        "request_id",
        how="left_anti",
    )
    if received_before:
        pending = pending.filter(
            F.col("received_at") < timestamp_literal(received_before)
        )
    with scratch_scope(shop.spark) as retain:
        validated = retain(validate_requests(pending, table, shop.live))
    is_accepted = F.col("status") == ACCEPTED
    rows_by_sink = {
        accepted: validated.filter(is_accepted).withColumn("id", F.expr("uuid()")),
        quarantine: validated.filter(~is_accepted).select("sent.*", "status"),
    }
    run_concurrently(
        shop.spark, lambda sink: sink.append(rows_by_sink[sink]), rows_by_sink
    )
    return validated
