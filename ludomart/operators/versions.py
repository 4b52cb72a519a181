"""Read append-only tables in which each load adds a new version of a row."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomart.functions.times import timestamp_literal
from ludomart.schemas import LOADED_AT


def latest(versions: DataFrame) -> DataFrame:
    """Return the most recently loaded row per ID. Rows with the same ID and load timestamp are duplicates.

    Spark keeps only the first row per ID both before and after the shuffle, so each map task emits
    one row per ID regardless of the number of duplicates.
    """
    newest_first = Window.partitionBy("id").orderBy(F.desc(LOADED_AT))
    return (
        versions.withColumn("_version", F.row_number().over(newest_first))
        .filter(F.col("_version") == 1)
        .drop("_version")
    )


def latest_as_of(versions: DataFrame, as_of: str | datetime) -> DataFrame:
    """Return the latest row per ID loaded at or before ``as_of``."""
    return latest(versions.filter(F.col(LOADED_AT) <= timestamp_literal(as_of)))


def version_summary(versions: DataFrame, event_time_col: str) -> DataFrame:
    """Return each ID's number of ``versions``, including duplicates, and the ``event_at`` of its latest version.

    ``first_at`` and ``last_at`` are the minimum and maximum event times across all versions.
    """
    return versions.groupBy("id").agg(
        F.count("*").alias("versions"),
        F.max_by(event_time_col, LOADED_AT).alias("event_at"),
        F.min(event_time_col).alias("first_at"),
        F.max(event_time_col).alias("last_at"),
    )


def load_timestamps(versions: DataFrame) -> DataFrame:
    """Return each distinct load timestamp with its ``previous_stamp`` and ``next_stamp``, one row per run."""
    timestamps = F.col("stamps")

    def with_neighbors(timestamp: Column, index: Column) -> Column:
        previous_ts = F.get(timestamps, index - 1)
        next_ts = F.get(timestamps, index + 1)
        return F.struct(
            timestamp.alias(LOADED_AT),
            previous_ts.alias("previous_stamp"),
            next_ts.alias("next_stamp"),
        )

    runs = versions.agg(F.sort_array(F.collect_set(LOADED_AT)).alias("stamps"))
    return runs.select(F.inline(F.transform(timestamps, with_neighbors)))


def build_validity_periods(versions: DataFrame, column: str) -> DataFrame:
    """Collapse each ID's versions into validity periods in which ``column`` is unchanged (SCD Type 2).

    Returns ``id``, ``valid_from``, ``valid_to`` (null for the current period), the value and the number
    of ``snapshots`` in the period. Rows are deduplicated first, so each window partition holds at most
    one row per load run.
    """
    id_window = Window.partitionBy("id")
    ordered_window = id_window.orderBy(LOADED_AT)
    position = F.col("position")
    period_starts = (
        versions.select("id", LOADED_AT, column)
        .distinct()
        .withColumns(
            {
                "position": F.row_number().over(ordered_window),
                "stamps": F.count("*").over(id_window),
                "previous": F.lag(column).over(ordered_window),
            }
        )
        .filter((position == 1) | ~F.col(column).eqNullSafe(F.col("previous")))
    )
    return period_starts.select(
        "id",
        F.col(LOADED_AT).alias("valid_from"),
        F.lead(LOADED_AT).over(ordered_window).alias("valid_to"),
        column,
        (
            F.coalesce(F.lead(position).over(ordered_window), F.col("stamps") + 1)
            - position
        ).alias("snapshots"),
    )
