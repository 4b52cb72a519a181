"""Validate the source schema's constraints in datasets that do not enforce them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions.measures import any_of
from ludomart.operators.joins import lookup_join, union_all
from ludomart.rules import TABLE_CONSTRAINTS, TableConstraints
from ludomart.schemas import (
    CATALOG,
    FACTS,
    GAMES,
    LOADED_AT,
    PURCHASES,
    REVIEWS,
    TABLES,
    TEXT,
    USERS,
    USERS_AND_FACTS,
    Table,
    schema_of,
)
from ludomart.scratch import materialize
from ludomart.session import run_concurrently
from ludomart.shop import ShopOrPath, Shop, open_shop
from ludomart.sources.stored import StoredTable
from ludomart.sources.warehouse import Warehouse

TableReader = Callable[[Table], DataFrame]

# Columns that no raw-layer constraint references, pruned from tables with a unique key.
_UNCHECKED_COLUMNS = (
    LOADED_AT,
    "country",
    "registered_at",
    "price_paid",
    "currency",
    "purchased_at",
    "created_at",
)


def _distinct_ids(rows: DataFrame) -> DataFrame:
    return rows.select("id").distinct()


def _get_raw_ids(shop: Shop, table: Table) -> DataFrame:
    """Return all ids ever loaded into the raw table. This does not require resolving the latest versions."""
    return _distinct_ids(
        shop.current(table) if table in CATALOG else shop.history(table)
    )


def _build_violation_conditions(
    rows: DataFrame, constraints: TableConstraints, read_parent_ids: TableReader
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``rows`` with validation helper columns added, and the violation condition for each constraint."""
    conditions = {
        f"{column}_required": F.isnull(column) for column in constraints.required
    }
    conditions |= {name: ~check() for name, check in constraints.checks.items()}
    annotated_df = rows
    for name, key in constraints.unique.items():
        duplicate_keys_df = (
            rows.groupBy(*key).agg((F.count("*") > 1).alias(name)).filter(F.col(name))
        )
        annotated_df = lookup_join(annotated_df, duplicate_keys_df, *key)
        conditions[name] = F.col(name)
    for name, (column, parent) in constraints.parents.items():
        parent_keys_df = read_parent_ids(parent).select(
            F.col("id").alias(column), F.lit(True).alias(name)
        )
        annotated_df = lookup_join(annotated_df, parent_keys_df, column)
        conditions[name] = F.isnotnull(column) & F.isnull(name)
    return annotated_df, conditions


def _find_violations(
    annotated_df: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Return each invalid ``id`` with the ``rules`` it violates. Valid rows are only counted, in the same pass."""
    has_violation = any_of(conditions.values())
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in conditions.items()))
    )
    return annotated_df.groupBy(
        F.when(has_violation, F.col("id").cast(TEXT)).alias("id"),
        F.when(has_violation, violated_rules).alias("rules"),
    ).count()


def get_violations_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return the audit table that stores one row per id and violated rule."""
    return warehouse.table(
        "audit", name, schema_of(table_name=TEXT, rule=TEXT, id=TEXT)
    )


def audit(
    tables: Sequence[tuple[Table, TableConstraints]],
    read_table: TableReader,
    read_parent_ids: TableReader,
    violations_table: StoredTable,
) -> DataFrame:
    """Overwrite the violations table and return checked-row and violation counts per table and rule."""
    table_results, rule_structs = [], []
    for table, constraints in tables:
        annotated_df, conditions = _build_violation_conditions(
            read_table(table), constraints, read_parent_ids
        )
        table_results.append(
            _find_violations(annotated_df, conditions).withColumn(
                "table_name", F.lit(table.name)
            )
        )
        rule_structs += [
            F.struct(F.lit(table.name).alias("table_name"), F.lit(rule).alias("rule"))
            for rule in conditions
        ]
    results_df = materialize(union_all(table_results))
    violations_df = results_df.withColumn("rule", F.explode("rules"))
    violations_table.replace(violations_df)
    row_counts_df = results_df.groupBy("table_name").agg(
        F.sum("count").alias("rows_checked")
    )
    violation_counts_df = violations_df.groupBy("table_name", "rule").agg(
        F.sum("count").alias("violations")
    )
    return (
        violations_table.spark.tvf.inline(F.array(*rule_structs))
        .join(row_counts_df, "table_name", "left")
        .join(violation_counts_df, ["table_name", "rule"], "left")
        .fillna(0)
    )


def _get_raw_rules(table: Table) -> TableConstraints:
    """Return the constraints a load can violate: it copies rows intact, but only a subset of rows and columns."""
    constraints = TABLE_CONSTRAINTS[table.name]
    unique_keys = {
        name: key
        for name, key in constraints.unique.items()
        if not set(key) & set(table.not_loaded)
    }
    return TableConstraints((), constraints.checks, unique_keys, constraints.parents)


def audit_raw_constraints(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Count the current raw rows that violate each constraint and write the violations to ``audit/raw``.

    The raw layer retains deleted rows and its tables are extracted at different times, so it can
    contain duplicate keys and orphan rows even when the source is consistent.
    """
    shop = open_shop(spark, data)
    violations_table = get_violations_table(
        shop.warehouse or shop.sandbox().warehouse, "raw"
    )
    audited_tables = (*USERS_AND_FACTS, GAMES)

    def read_audit_input(table: Table) -> DataFrame:
        """Read the latest row versions, materializing them if a uniqueness check will scan them twice."""
        current_df = shop.current(table)
        return (
            materialize(current_df.drop(*_UNCHECKED_COLUMNS))
            if _get_raw_rules(table).unique
            else current_df
        )

    current_dfs = {
        table.name: df
        for table, df in zip(
            audited_tables, run_concurrently(spark, read_audit_input, audited_tables)
        )
    }
    tables = [(table, _get_raw_rules(table)) for table in audited_tables]
    return audit(
        tables,
        lambda table: current_dfs[table.name],
        lambda parent: _get_raw_ids(shop, parent),
        violations_table,
    )


def _get_source_rules(table: Table) -> TableConstraints:
    constraints = TABLE_CONSTRAINTS[table.name]
    return TableConstraints(
        ("id", *constraints.required),
        constraints.checks,
        {"id_unique": ("id",), **constraints.unique},
        constraints.parents,
    )


def audit_source_constraints(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Count the source rows that violate each constraint and write the violations to ``audit/source``.

    Primary keys and required columns are also checked, so this can validate an export before loading.
    """
    shop = open_shop(spark, data)
    violations_table = get_violations_table(
        shop.warehouse or shop.sandbox().warehouse, "source"
    )
    tables = [(table, _get_source_rules(table)) for table in TABLES]
    return audit(
        tables,
        shop.live,
        lambda parent: _distinct_ids(shop.live(parent)),
        violations_table,
    )


def raw_duplicate_keys(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Find natural keys shared by multiple raw ids, such as a repurchased game, and the newest id for each.

    The raw layer retains deleted rows, so all ids except ``newest_id`` were probably deleted from the
    source. ``key_value`` is either a username or a user id and game id separated by '|'.
    """
    shop = open_shop(spark, data)

    def select_natural_keys(table: Table) -> DataFrame:
        (key_columns,) = _get_raw_rules(table).unique.values()
        return shop.current(table).select(
            F.lit(table.name).alias("table_name"),
            F.concat_ws("|", *key_columns).alias("key_value"),
            F.struct((-F.unix_micros(table.event_time)).alias("age"), "id").alias(
                "holder"
            ),
        )

    return (
        union_all(map(select_natural_keys, (PURCHASES, REVIEWS, USERS)))
        .groupBy("table_name", "key_value")
        .agg(F.count("*").alias("id_count"), F.min("holder")["id"].alias("newest_id"))
        .filter(F.col("id_count") > 1)
    )


def raw_orphan_rows(spark: SparkSession, data: ShopOrPath) -> DataFrame:
    """Find raw facts with a missing user or game, and flag those the next user snapshot will resolve.

    These facts have blank attributes in the marts. The result has one row per missing parent. Users
    that now exist in the source are picked up by the next load.
    """
    shop = open_shop(spark, data)
    facts_df = union_all(
        shop.current(table).select(
            F.lit(table.name).alias("table_name"), "id", "user_id", "game_id"
        )
        for table in FACTS
    )
    users_df = (
        union_all(
            [
                shop.history(USERS).select("id", F.lit(True).alias("loaded")),
                shop.live(USERS).select("id"),
            ]
        )
        .groupBy(F.col("id").alias("user_id"))
        .agg(F.bool_or(F.isnotnull("loaded")).alias("user_loaded"))
    )
    games_df = _get_raw_ids(shop, GAMES).select(
        F.col("id").alias("game_id"), F.lit(True).alias("game_loaded")
    )

    def build_orphan_struct(parent: str, resolves_next_run: Column) -> Column:
        parent_id = F.col(f"{parent}_id").alias("parent_id")
        orphan_struct = F.struct(
            F.lit(parent).alias("parent"),
            parent_id,
            resolves_next_run.alias("heals_next_run"),
        )
        return F.when(~F.col(f"{parent}_loaded").eqNullSafe(True), orphan_struct)

    missing_parents = F.array(
        build_orphan_struct("user", F.isnotnull("user_loaded")),
        build_orphan_struct("game", F.lit(False)),
    )
    return (
        lookup_join(lookup_join(facts_df, users_df, "user_id"), games_df, "game_id")
        .select("table_name", "id", F.inline(missing_parents))
        .filter(F.isnotnull("parent"))
    )
