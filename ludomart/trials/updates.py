"""Trial runs that modify the raw layer and then refresh the three marts already built from it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.defaults import NEXT_RUN
from ludomart.functions.measures import any_of, total
from ludomart.operators.joins import union_all
from ludomart.plans import updates
from ludomart.plans.job import run_job
from ludomart.plans.load import Run, load_raw
from ludomart.plans.maintenance import roll_back
from ludomart.plans.marts import GAME_ATTRIBUTES, build_marts
from ludomart.schemas import CATALOG, MARTS, MONTH_COLUMN, TABLES, Mart
from ludomart.session import run_concurrently
from ludomart.shop import ShopOrPath, Shop, open_shop
from ludomart.trials.marts import read_stored_marts


def _create_sandbox_with_marts(
    spark: SparkSession, data: ShopOrPath, run_time: datetime
) -> Shop:
    """Create a sandbox and build its marts from the history of all seven tables."""
    shop = open_shop(spark, data, catalog_history=True).sandbox(*TABLES)
    build_marts(shop, run_time)
    return shop


def update_marts(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Run the daily job: load the raw layer, then incrementally update the marts' affected month partitions.

    Return, per mart, month, genre and country, the resulting row count and measure, the number of
    rows added or changed, and whether the month was rewritten.
    """
    shop = _create_sandbox_with_marts(spark, data, run_time)
    group_cols = [MONTH_COLUMN, "genre_name", "user_country"]
    run_job(shop, "raw", run_time=run_time)
    mart_updates = updates.update_marts(shop, run_time)
    change_dfs = (
        update.changes.filter(F.isnotnull("new")).select(
            F.lit(name).alias("mart"),
            *(f"new.{column}" for column in group_cols),
            F.isnull("old").alias("is_added"),
        )
        for name, update in mart_updates.items()
    )
    is_rewritten = any_of(
        (F.col("mart") == name) & F.col(MONTH_COLUMN).isin(update.months)
        for name, update in mart_updates.items()
    )
    return (
        union_all([read_stored_marts(shop), *change_dfs])
        .groupBy("mart", *group_cols)
        .agg(
            F.count_if(F.isnull("is_added")).alias("row_count"),
            total("measure").alias("measure"),
            F.count_if("is_added").alias("added"),
            F.count_if(~F.col("is_added")).alias("changed"),
        )
        .withColumn("rewritten", is_rewritten)
    )


def restate_mart_catalog(
    spark: SparkSession, data: ShopOrPath, run_time: datetime = NEXT_RUN
) -> DataFrame:
    """Apply a new snapshot of genres, developers and games and return the mart rows that change.

    Each row has the old and new values of all game attributes. Only the sales mart has developers and platforms.
    """
    shop = _create_sandbox_with_marts(spark, data, run_time)
    load_raw(shop, Run.at(run_time), CATALOG)

    def restate_and_diff(mart: Mart) -> DataFrame:
        diff_cols = []
        for name in (name for name in GAME_ATTRIBUTES if name in mart.schema.names):
            diff_cols += [
                F.col(f"old.{name}").alias(f"old_{name}"),
                F.col(name).alias(f"new_{name}"),
            ]
        changed_df = updates.restate_mart(shop, mart, run_time, GAME_ATTRIBUTES)
        return changed_df.select(
            F.lit(mart.name).alias("mart"), "id", MONTH_COLUMN, "game_id", *diff_cols
        )

    return union_all(run_concurrently(spark, restate_and_diff, MARTS))


def roll_back_load_run(
    spark: SparkSession,
    data: ShopOrPath,
    loaded_at: str | datetime = datetime(2026, 1, 1, 3, 1, 18, tzinfo=UTC),
    run_time: datetime = NEXT_RUN,
) -> DataFrame:
    """Roll back the load run with timestamp ``loaded_at`` and summarize the impact per mart and month.

    Of a month's rows before the rollback, ``removed`` counts those deleted from the mart and
    ``reverted`` counts those restored to earlier fact, user or game values.
    """
    shop = _create_sandbox_with_marts(spark, data, run_time)
    old_month = F.col(f"old.{MONTH_COLUMN}").alias("old")
    new_month = F.col(f"new.{MONTH_COLUMN}").alias("new")
    changes_df = union_all(
        update.changes.select(
            F.lit(name).alias("mart"),
            F.isnull("new").alias("is_removed"),
            old_month,
            new_month,
        )
        for name, update in roll_back(shop, loaded_at, run_time).items()
    )
    unpivoted_df = changes_df.unpivot(
        ["mart", "is_removed"], ["old", "new"], "kind", MONTH_COLUMN
    ).filter(F.isnotnull(MONTH_COLUMN))
    is_old, is_new, is_stored = (
        F.col("kind") == kind for kind in ("old", "new", "stored")
    )
    return (
        union_all(
            [read_stored_marts(shop).withColumn("kind", F.lit("stored")), unpivoted_df]
        )
        .groupBy("mart", MONTH_COLUMN)
        .agg(
            # Reconstruct the pre-rollback count: current rows, minus the changes' new rows, plus their old rows.
            (F.count_if(is_stored) - F.count_if(is_new) + F.count_if(is_old)).alias(
                "rows_before"
            ),
            F.count_if(is_stored).alias("rows_after"),
            total("measure").alias("measure_after"),
            F.count_if(is_old & F.col("is_removed")).alias("removed"),
            F.count_if(is_old & ~F.col("is_removed")).alias("reverted"),
        )
    )
