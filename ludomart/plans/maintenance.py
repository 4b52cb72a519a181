"""Raw layer maintenance between runs: compaction, propagating hard deletes that loads miss, and rollback.

Each rewrite commits atomically, so an interrupted rewrite leaves the table unchanged.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions.times import timestamp_literal
from ludomart.operators.joins import anti_join_keys
from ludomart.operators.months import months_spanned
from ludomart.operators.versions import latest, version_summary
from ludomart.plans.load import LOADER
from ludomart.plans.updates import RawDeletion, MartUpdate, update_marts
from ludomart.schemas import FACTS, LOADED_AT, TABLES, Table
from ludomart.scratch import materialize
from ludomart.session import run_concurrently
from ludomart.shop import Shop


def compact(shop: Shop, table: Table) -> int:
    """Deduplicate a raw table to the latest version of each id, and return the remaining row count.

    This makes reads cheaper but discards the history of earlier loads.
    """
    return shop.warehouse.raw(table).rewrite(latest)


def remove_deleted(shop: Shop, table: Table) -> DataFrame:
    """Delete all raw rows whose id is no longer in the source, rewriting only the affected month partitions.

    Returns the version summary of each deleted id. The next update or rebuild removes them from the marts.
    """
    raw = shop.warehouse.raw(table)
    summaries = version_summary(raw.read(), table.event_time)
    deleted = materialize(summaries.join(shop.live(table), "id", "left_anti"))
    months = months_spanned(deleted, raw)
    raw.rewrite(
        lambda df: anti_join_keys(df, deleted.select("id")), months, regroup=False
    )
    return deleted


def roll_back(
    shop: Shop, loaded_at: str | datetime, built_at: datetime
) -> dict[str, MartUpdate]:
    """Delete the rows with the given load timestamp from all raw tables, and update the marts to match.

    Each id reverts to its latest remaining version or is removed, so earlier versions must not have been
    compacted away since the run. The load can then be rerun with the same run time. An interrupted
    rollback can be completed by retrying it.
    """
    is_from_run = F.col(LOADED_AT) == timestamp_literal(loaded_at)

    def roll_back_table(table: Table) -> RawDeletion | None:
        raw = shop.warehouse.raw(table)
        months = None
        deletion = None
        if table in FACTS:
            # The rewrite's filter also drops rows with a null load timestamp.
            rows_to_delete = raw.read().filter(is_from_run | F.isnull(LOADED_AT))
            has_run_by_month = dict(
                rows_to_delete.groupBy(raw.month).agg(F.bool_or(is_from_run)).collect()
            )
            if not (
                months := [
                    month for month, has_run in has_run_by_month.items() if has_run
                ]
            ):
                return None
            deletion = RawDeletion(
                raw.parts(), rows_to_delete.select("id"), set(has_run_by_month)
            )
        elif raw.read().filter(is_from_run).isEmpty():
            return None
        raw.forget_batch(LOADER)
        if table in FACTS:
            shop.warehouse.staging(table).truncate()
        raw.rewrite(lambda df: df.filter(~is_from_run), months, regroup=False)
        return deletion

    deletions = zip(TABLES, run_concurrently(shop.spark, roll_back_table, TABLES))
    return update_marts(
        shop,
        built_at,
        {table.name: deletion for table, deletion in deletions if deletion},
    )
