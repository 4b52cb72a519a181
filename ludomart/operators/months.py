"""Update month-partitioned tables without rewriting unchanged partitions."""

from collections.abc import Collection
from itertools import chain

from pyspark.sql import Column, DataFrame

from ludomart.functions.times import utc_month
from ludomart.operators.joins import lookup_join, union_all
from ludomart.schemas import MONTH_COLUMN
from ludomart.sources.stored import BatchId, Transform, StoredTable

# Number of appends after which a month partition's small files are compacted.
APPENDS_PER_MERGE = 100


def distinct_months(
    rows: DataFrame, month_col: Column | str = MONTH_COLUMN
) -> list[str]:
    """Return the sorted distinct months in ``rows``."""
    return sorted(row[0] for row in rows.select(month_col).distinct().collect())


def months_spanned(rows: DataFrame, table: StoredTable) -> list[str]:
    """Return the months of each row's ``first_at`` and ``last_at``, plus the table's partitions between them."""
    month_ranges = (
        rows.select(utc_month("first_at"), utc_month("last_at")).distinct().collect()
    )
    months_between = [
        month
        for month in table.months()
        if any(first < month < last for first, last in month_ranges)
    ]
    return sorted({*chain(*month_ranges), *months_between})


def append_and_merge(
    table: StoredTable,
    rows: DataFrame,
    batch: BatchId,
    appends: int = APPENDS_PER_MERGE,
    merge: Transform = lambda df: df,
) -> None:
    """Append a batch to a frequently written table and compact each month with at least ``appends`` appends.

    ``merge`` may drop rows superseded within the same month. An unpartitioned table is compacted in full.
    """
    table.append(rows, batch)
    if len(table.folders()) >= appends:
        table.rewrite(
            merge, table.months(min_folders=appends) if table.months() else None
        )


def upsert(
    table: StoredTable, rows: DataFrame, keys: DataFrame, months: Collection[str]
) -> None:
    """Delete the existing rows that match ``keys`` and insert ``rows``. This operation is idempotent.

    ``months`` must cover both the new and the replaced rows, which may be in different partitions.
    """
    table.rewrite(
        lambda existing: union_all(
            [lookup_join(existing, keys, *keys.columns, how="left_anti"), rows]
        ),
        months,
    )
