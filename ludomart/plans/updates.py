"""Incremental mart updates that match a full rebuild while rewriting only the changed month partitions.

Changes are detected first, using narrow projections: facts in added or removed raw parts, and users and
games whose attributes are stale in the mart. Only the affected partitions are read in full.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions.measures import as_struct
from ludomart.functions.times import timestamp_literal, utc_month
from ludomart.operators.joins import sparse_lookup_join, union_all
from ludomart.operators.months import distinct_months, upsert
from ludomart.operators.versions import latest
from ludomart.plans.marts import (
    ATTRIBUTES,
    GAME_ATTRIBUTES,
    PreparedDimensions,
    diff_raw_parts,
    prepare_batch_dimensions,
    materialize_dimensions,
    reflecting,
    build_timestamped_mart_rows,
    with_dimension_attributes,
)
from ludomart.schemas import LOADED_AT, MARTS, MONTH_COLUMN, UPDATED_AT, Mart
from ludomart.scratch import materialize
from ludomart.session import run_concurrently
from ludomart.shop import Shop
from ludomart.sources.stored import StoredTable, get_partition_months

log = logging.getLogger(__name__)

_ATTRIBUTES_BY_KEY = {"user_id": ("user_country",), "game_id": GAME_ATTRIBUTES}


class MartUpdate(NamedTuple):
    """The rewritten ``months`` and the row-level ``changes``: each changed ``id`` with its ``old`` and ``new`` values.

    ``old`` is null for inserts, and ``new`` is null for deletes.
    """

    months: list[str]
    changes: DataFrame


class RawDeletion(NamedTuple):
    """A raw table's ``parts`` immediately before a delete, and the ``ids`` and ``months`` of the deleted rows."""

    parts: list[str]
    ids: DataFrame
    months: set[str]


def update_marts(
    shop: Shop, built_at: datetime, deletions: Mapping[str, RawDeletion] | None = None
) -> dict[str, MartUpdate]:
    """Propagate all raw layer changes to the three marts: loads with any run time, deletes and rollbacks.

    Each mart is updated atomically, and a rerun rewrites nothing. If ``deletions`` maps a raw table's name
    to its most recent change, facts that the change only moved to new parts are not compared.
    """
    dimensions = materialize_dimensions(shop)

    def update(mart: Mart) -> MartUpdate:
        return _update_mart(
            shop, mart, built_at, dimensions, (deletions or {}).get(mart.fact.name)
        )

    return {
        mart.name: result
        for mart, result in zip(MARTS, run_concurrently(shop.spark, update, MARTS))
    }


def _update_mart(
    shop: Shop,
    mart: Mart,
    built_at: datetime,
    dimensions: PreparedDimensions,
    deletion: RawDeletion | None,
) -> MartUpdate:
    table = shop.warehouse.mart(mart)
    parts = shop.warehouse.raw(mart.fact).parts()
    fact_changes = materialize(
        _compute_fact_changes(shop, mart, parts, built_at, dimensions, deletion)
    )
    stale_keys = _find_stale_dimension_keys(shop, mart, ATTRIBUTES, dimensions)
    fact_months = distinct_months(
        fact_changes,
        F.explode(
            F.array_compact(F.array(f"old.{MONTH_COLUMN}", f"new.{MONTH_COLUMN}"))
        ),
    )
    months = sorted({*fact_months, *_get_stale_months(stale_keys)})

    def restate_unchanged_facts(mart_df: DataFrame) -> DataFrame:
        in_changed_month = F.col(MONTH_COLUMN).isin(fact_months)
        retained = sparse_lookup_join(
            mart_df.filter(in_changed_month),
            fact_changes.select("id"),
            "id",
            how="left_anti",
        )
        return _restate_rows(
            retained.unionByName(mart_df.filter(~in_changed_month)),
            mart,
            stale_keys,
            built_at,
        )

    restated = restate_unchanged_facts(table.read(months)).select(
        "id", "old", as_struct(_value_columns(mart)).alias("new")
    )
    upserts = fact_changes.filter(F.isnotnull("new")).select(
        "id", "new.*", timestamp_literal(built_at).alias(UPDATED_AT)
    )
    with reflecting(shop.warehouse.built_from(mart), parts):
        table.rewrite(
            lambda df: restate_unchanged_facts(df).drop("old").unionByName(upserts),
            months,
        )
    log.info("mart.%s: %d months rewritten", mart.name, len(months))
    return MartUpdate(months, fact_changes.unionByName(restated.filter("old != new")))


def refresh_mart(
    shop: Shop, mart: Mart, loaded_since: datetime, built_at: datetime
) -> list[str]:
    """Upsert the facts loaded at or after ``loaded_since`` into a mart, and return the rewritten months.

    If the mart already includes all earlier loads, running this and ``restate_mart`` is equivalent to a rebuild.
    """
    table = shop.warehouse.mart(mart)
    facts = materialize(
        latest(
            shop.history(mart.fact).filter(
                F.col(LOADED_AT) >= timestamp_literal(loaded_since)
            )
        )
    )
    ids = facts.select("id")
    # A corrected event time can move a fact out of a partition that receives no new rows.
    old_months = table.read().join(ids, "id", "left_semi").select(MONTH_COLUMN)
    months = distinct_months(
        old_months.union(facts.select(utc_month(mart.fact.event_time)))
    )
    with reflecting(shop.warehouse.built_from(mart), None):
        upsert(
            table,
            build_timestamped_mart_rows(
                shop, mart, facts, built_at, prepare_batch_dimensions(shop, facts)
            ),
            ids,
            months,
        )
    return months


def restate_mart(
    shop: Shop, mart: Mart, built_at: datetime, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Update the given user and game attributes in a mart to their current values, leaving fact columns unchanged.

    Returns the changed rows, with their previous values in the ``old`` struct.
    """
    table = shop.warehouse.mart(mart)
    stale_keys = _find_stale_dimension_keys(
        shop, mart, attributes, PreparedDimensions()
    )
    months = _get_stale_months(stale_keys)
    changed = _restate_rows(table.read(months), mart, stale_keys, built_at).filter(
        as_struct(_value_columns(mart)) != F.col("old")
    )
    table.rewrite(
        lambda df: _restate_rows(df, mart, stale_keys, built_at).drop("old"), months
    )
    return changed


def _value_columns(mart: Mart) -> list[str]:
    """Return the columns compared to detect changes between rows with the same id."""
    return [name for name in mart.schema.names if name not in ("id", UPDATED_AT)]


def _compute_fact_changes(
    shop: Shop,
    mart: Mart,
    parts: list[str],
    built_at: datetime,
    dimensions: PreparedDimensions,
    deletion: RawDeletion | None,
) -> DataFrame:
    """Compute row-level changes for the ids in new raw parts and in months where a raw part was removed.

    If ``deletion`` is given, its pre-delete parts are used instead of ``parts`` and its ids are also compared.
    """
    table = shop.warehouse.mart(mart)
    raw = shop.warehouse.raw(mart.fact)
    new_parts, removed_parts = diff_raw_parts(
        shop.warehouse.built_from(mart), deletion.parts if deletion else parts
    )
    removed_part_months = (
        None if removed_parts is None else get_partition_months(removed_parts)
    )
    new_rows = raw.read_parts(new_parts)
    candidate_ids = new_rows.select("id").union(
        table.read(removed_part_months).select("id")
    )
    ids = materialize(
        (candidate_ids.union(deletion.ids) if deletion else candidate_ids).distinct()
    )
    if removed_part_months == set() and not deletion:
        # Only a later load timestamp can supersede a new row, so file statistics let Spark skip older data.
        (min_loaded_at_micros,) = new_rows.agg(F.unix_micros(F.min(LOADED_AT))).first()
        versions = raw.read().filter(
            F.col(LOADED_AT)
            >= F.timestamp_micros(F.lit(min_loaded_at_micros).cast("long"))
        )
        mart_months = _find_months_with_ids(table, ids)
    else:
        raw_months = _find_months_with_ids(raw, ids)
        versions = raw.read(raw_months)
        # The mart's version of a fact is either still in the raw table, was in a removed part, or was just deleted.
        mart_months = (
            None
            if removed_part_months is None
            else removed_part_months.union(
                raw_months, deletion.months if deletion else ()
            )
        )
    expected = build_timestamped_mart_rows(
        shop,
        mart,
        latest(sparse_lookup_join(versions, ids, "id", how="left_semi")),
        built_at,
        dimensions,
    )
    existing = sparse_lookup_join(table.read(mart_months), ids, "id", how="left_semi")
    old_values = existing.select("id", as_struct(_value_columns(mart)).alias("old"))
    return old_values.join(
        expected.select("id", as_struct(_value_columns(mart)).alias("new")),
        "id",
        "full",
    ).filter("NOT old <=> new")


def _find_months_with_ids(table: StoredTable, ids: DataFrame) -> list[str]:
    """Return the month partitions that contain any of the ids.

    All partitions are scanned because a corrected event time can move a fact to any month.
    """
    return distinct_months(
        sparse_lookup_join(table.read(), ids, "id", how="left_semi"), table.month
    )


def _find_stale_dimension_keys(
    shop: Shop, mart: Mart, attributes: Sequence[str], dimensions: PreparedDimensions
) -> dict[str, DataFrame]:
    """Find the users and games whose attributes are stale in the mart.

    Returns one DataFrame per key column, with each key's affected ``months`` and ``current`` attributes.
    """
    attributes_by_key = {
        key: names
        for key, key_attributes in _ATTRIBUTES_BY_KEY.items()
        if (
            names := [
                name
                for name in key_attributes
                if name in attributes and name in mart.schema.names
            ]
        )
    }
    df = _get_stored_attributes(shop.warehouse.mart(mart).read(), attributes_by_key)
    # Compare games first, so that up-to-date games are filtered out before the shuffle for the users join.
    for key, names in reversed(attributes_by_key.items()):
        joined = with_dimension_attributes(
            df.withColumnRenamed("key", key), shop, names, dimensions
        )
        df = (
            joined.filter(
                (F.col("kind") != key) | (F.col(f"of_{key}") != as_struct(names))
            )
            .withColumn(f"of_{key}", F.when(F.col("kind") == key, as_struct(names)))
            .withColumnRenamed(key, "key")
            .drop(*names)
        )
    mismatches = materialize(
        df.groupBy(df.drop(MONTH_COLUMN).columns).agg(
            F.collect_set(MONTH_COLUMN).alias("months")
        )
    )
    stale_keys = {
        key: mismatches.filter(F.col("kind") == key)
        .select("key", "months", f"of_{key}")
        .toDF(key, "months", "current")
        for key in attributes_by_key
    }
    if len(stale_keys) > 1:
        # Materialize games separately: sharing files with many users would make them look too large to broadcast.
        stale_keys["game_id"] = materialize(stale_keys["game_id"])
    return stale_keys


def _get_stored_attributes(
    mart_df: DataFrame, attributes_by_key: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the distinct dimension keys and their stored attributes per month, in a single scan of the mart.

    ``kind`` holds the key column's name, ``key`` its value, and ``of_<kind>`` a struct of its attributes.
    """
    unpivoted = mart_df.unpivot(
        [MONTH_COLUMN, *chain(*attributes_by_key.values())],
        list(attributes_by_key),
        "kind",
        "key",
    )
    attribute_structs = (
        F.when(F.col("kind") == key, as_struct(names)).alias(f"of_{key}")
        for key, names in attributes_by_key.items()
    )
    return unpivoted.select(MONTH_COLUMN, "kind", "key", *attribute_structs).distinct()


def _get_stale_months(stale_keys: dict[str, DataFrame]) -> list[str]:
    return distinct_months(
        union_all(keys_df.select("months") for keys_df in stale_keys.values()),
        F.explode("months"),
    )


def _restate_rows(
    mart_df: DataFrame, mart: Mart, stale_keys: dict[str, DataFrame], built_at: datetime
) -> DataFrame:
    """Apply current attributes and a new update timestamp to rows with stale keys, keeping previous values in ``old``."""
    df = mart_df.withColumn("old", as_struct(_value_columns(mart)))
    for key, keys_df in stale_keys.items():
        updated_columns = {
            name: F.coalesce(f"current.{name}", name)
            for name in keys_df.schema["current"].dataType.names
        }
        updated_columns[UPDATED_AT] = F.when(
            F.isnull("current"), F.col(UPDATED_AT)
        ).otherwise(timestamp_literal(built_at))
        df = (
            sparse_lookup_join(df, keys_df.drop("months"), key)
            .withColumns(updated_columns)
            .drop("current")
        )
    return df
