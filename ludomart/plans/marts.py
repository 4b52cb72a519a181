"""Mart layer: denormalize facts with their dimension attributes so that reports need no joins.

Facts with a missing user, game, genre or developer are kept and get empty attributes.
Attributes always hold their current values, even on historical facts (SCD Type 1).
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions.measures import empty_if_null
from ludomart.functions.times import (
    timestamp_literal,
    month_label,
    utc_date,
    year_month,
)
from ludomart.operators.joins import is_broadcastable, lookup_join
from ludomart.operators.versions import latest
from ludomart.plans.load import ProgressCallback, log_progress
from ludomart.schemas import (
    DEVELOPERS,
    GAMES,
    GENRES,
    MARTS,
    MONTH_COLUMN,
    TEXT_LIST,
    UPDATED_AT,
    USERS,
    Mart,
)
from ludomart.scratch import materialize, scratch_scope
from ludomart.session import run_concurrently
from ludomart.shop import Shop
from ludomart.sources.stored import StoredTable

GAME_ATTRIBUTES = ("game_title", "genre_name", "developer_name", "platform")
ATTRIBUTES = ("user_country", *GAME_ATTRIBUTES)

# Attributes that come from a game's parent dimensions, mapped to the parent table and join key.
_PARENT_DIMENSIONS = {
    "genre_name": (GENRES, "genre_id"),
    "developer_name": (DEVELOPERS, "developer_id"),
}


class PreparedDimensions(NamedTuple):
    """Precomputed current users and game catalog. A dimension left as None is read from the raw layer."""

    users: DataFrame | None = None
    games: DataFrame | None = None


def _read_catalog_tables(
    shop: Shop, attributes: Sequence[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the games dimension and a mapping from attribute to each required parent dimension."""
    parents = {
        name: shop.current(parent)
        for name, (parent, _) in _PARENT_DIMENSIONS.items()
        if name in attributes
    }
    return shop.current(GAMES), parents


def _join_parent_dimensions(
    games: DataFrame, parents: dict[str, DataFrame]
) -> DataFrame:
    games = games.withColumnsRenamed({"id": "game_id", "title": "game_title"})
    for name, parent in parents.items():
        _, join_key = _PARENT_DIMENSIONS[name]
        games = lookup_join(
            games, parent.select("id", "name").toDF(join_key, name), join_key
        ).withColumn(name, empty_if_null(name))
    return games


def build_game_catalog(shop: Shop, *attributes: str) -> DataFrame:
    """Return every ``game_id`` with the given attributes, joining only the required tables."""
    return _join_parent_dimensions(*_read_catalog_tables(shop, attributes)).select(
        "game_id", *attributes
    )


def _build_catalog_lookup(shop: Shop, attributes: Sequence[str]) -> DataFrame:
    """Build the game catalog, with a broadcast hint if its input tables are small enough.

    Spark estimates a join's size as the product of its inputs, so it would shuffle the catalog without the hint.
    """
    games, parents = _read_catalog_tables(shop, attributes)
    catalog = _join_parent_dimensions(games, parents)
    return (
        F.broadcast(catalog) if is_broadcastable(games, *parents.values()) else catalog
    )


def with_game_attributes(
    df: DataFrame, shop: Shop, *attributes: str, games: DataFrame | None = None
) -> DataFrame:
    """Add the given game attributes with a single join on ``game_id``, even if they span several tables."""
    catalog = _build_catalog_lookup(shop, attributes) if games is None else games
    defaults = {
        name: F.array().cast(TEXT_LIST) if name == "platform" else F.lit("")
        for name in attributes
    }
    return lookup_join(df, catalog.select("game_id", *attributes), "game_id").select(
        *df.columns,
        *(F.coalesce(name, default).alias(name) for name, default in defaults.items()),
    )


def with_user_country(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_country`` by looking up ``user_id`` in ``users``, which must have one row per id."""
    countries = users.select("id", "country").toDF("user_id", "user_country")
    return lookup_join(df, countries, "user_id").withColumn(
        "user_country", empty_if_null("user_country")
    )


def with_dimension_attributes(
    df: DataFrame,
    shop: Shop,
    columns: Sequence[str],
    dimensions: PreparedDimensions = PreparedDimensions(),
) -> DataFrame:
    """Add the dimension attributes listed in ``columns``, reading only the required dimensions."""
    if "user_country" in columns:
        df = with_user_country(
            df, shop.current(USERS) if dimensions.users is None else dimensions.users
        )
    # Add the wide game attributes last to keep them out of any shuffle for the users join.
    if game_attributes := [name for name in columns if name in GAME_ATTRIBUTES]:
        df = with_game_attributes(df, shop, *game_attributes, games=dimensions.games)
    return df


def materialize_dimensions(shop: Shop, workers: int = 2) -> PreparedDimensions:
    """Materialize the current users and game catalog in scratch storage for reuse across marts."""
    dimensions = shop.current(USERS).select("id", "country"), build_game_catalog(
        shop, *GAME_ATTRIBUTES
    )
    return PreparedDimensions(
        *run_concurrently(shop.spark, materialize, dimensions, workers)
    )


def prepare_batch_dimensions(shop: Shop, batch: DataFrame) -> PreparedDimensions:
    """For a small fact batch, prefilter to the users it references to avoid shuffling all user snapshots."""
    user_ids = batch.select(F.col("user_id").alias("id")).distinct()
    if not is_broadcastable(user_ids):
        return PreparedDimensions()
    return PreparedDimensions(
        users=latest(shop.history(USERS).join(F.broadcast(user_ids), "id", "left_semi"))
    )


def build_mart_rows(
    shop: Shop,
    mart: Mart,
    facts: DataFrame,
    columns: Sequence[str],
    dimensions: PreparedDimensions = PreparedDimensions(),
) -> DataFrame:
    """Build the given mart columns from ``facts``, which must have one row per id."""
    dated_facts = facts.withColumn(mart.date, utc_date(mart.fact.event_time))
    return (
        with_dimension_attributes(dated_facts, shop, columns, dimensions)
        .withColumn(MONTH_COLUMN, year_month(mart.date))
        .select(*columns)
    )


def build_timestamped_mart_rows(
    shop: Shop,
    mart: Mart,
    facts: DataFrame,
    built_at: datetime,
    dimensions: PreparedDimensions,
) -> DataFrame:
    """Build complete mart rows from ``facts``, with ``built_at`` as their update timestamp."""
    return build_mart_rows(
        shop,
        mart,
        facts.withColumn(UPDATED_AT, timestamp_literal(built_at)),
        mart.schema.names,
        dimensions,
    )


def _parts_to_df(origin: StoredTable, parts: list[str]) -> DataFrame:
    return origin.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(parts).cast(TEXT_LIST)).alias("part")
    )


def diff_raw_parts(
    origin: StoredTable, parts: list[str]
) -> tuple[list[str], list[str] | None]:
    """Compare the raw ``parts`` with a mart's lineage table ``origin``, and return the added and removed parts.

    If the lineage is unknown, all parts count as added and None is returned for the removed parts.
    """
    if not origin.folders():
        return parts, None
    recorded_parts = {row.part for row in origin.read().collect()}
    return [part for part in parts if part not in recorded_parts], sorted(
        recorded_parts.difference(parts)
    )


@contextmanager
def reflecting(origin: StoredTable, parts: list[str] | None) -> Iterator[None]:
    """Record the raw ``parts`` in a mart's lineage table ``origin`` once the block succeeds.

    Outdated lineage is cleared first, so after a failure the next update compares all of the mart's facts.
    """
    is_unchanged = parts is not None and diff_raw_parts(origin, parts) == ([], [])
    if origin.folders() and not is_unchanged:
        origin.truncate()
    yield
    if parts and not is_unchanged:
        origin.replace(_parts_to_df(origin, parts))


def build_mart(
    shop: Shop,
    mart: Mart,
    built_at: datetime,
    dimensions: PreparedDimensions = PreparedDimensions(),
) -> int:
    """Rebuild a mart from the full raw history, and return its row count."""
    table = shop.warehouse.mart(mart)
    with reflecting(
        shop.warehouse.built_from(mart), shop.warehouse.raw(mart.fact).parts()
    ):
        return table.replace(
            build_timestamped_mart_rows(
                shop, mart, shop.current(mart.fact), built_at, dimensions
            )
        )


def build_marts(
    shop: Shop,
    built_at: datetime,
    on_progress: ProgressCallback = log_progress,
    workers: int = 4,
) -> dict[str, int]:
    """Rebuild all three marts with a single scan of the dimensions, and return the row count per mart."""
    with scratch_scope(shop.spark):
        dimensions = materialize_dimensions(shop, workers)

        def build(mart: Mart) -> tuple[str, int]:
            count = build_mart(shop, mart, built_at, dimensions)
            on_progress("mart", mart.name, count)
            return mart.name, count

        return dict(run_concurrently(shop.spark, build, MARTS, workers))


def read_mart(shop: Shop, mart: Mart, *columns: str) -> DataFrame:
    """Read columns from the stored mart, or compute them from the raw layer if it has not been built."""
    if shop.warehouse and (table := shop.warehouse.mart(mart)).folders():
        return table.read().select(*columns)
    return build_mart_rows(shop, mart, shop.current(mart.fact), columns)


def read_mart_date_range(
    shop: Shop, mart: Mart, start_date: date, end_date: date
) -> DataFrame:
    """Read a stored mart from ``start_date`` to ``end_date`` inclusive, pruning all other month partitions."""
    table = shop.warehouse.mart(mart)
    months = [
        month
        for month in table.months()
        if month_label(start_date) <= month <= month_label(end_date)
    ]
    return table.read(months).filter(F.col(mart.date).between(start_date, end_date))
