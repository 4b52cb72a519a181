"""As-of aggregations over a key's events before or after each row. Rows and events are timestamped by ``at``.

A range join would pair every row with every event of the same key. Instead, rows and events are unioned,
sorted by time and aggregated with a cumulative window. Events with a null timestamp are ignored.

``events`` is either a separate DataFrame or a predicate that identifies the events within ``rows``, which
avoids scanning a table that holds both twice. The predicate must never be null or depend on the timestamp.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ludomart.functions.times import MINUTE, floor_div, add_micros, time_bucket
from ludomart.operators.joins import union_all
from ludomart.operators.skew import detect_hot_keys


class Aggregation(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of an event column. The result is null if there are no values."""

    aggregate: Callable[[str], Column]
    value: Column

    def merge(self, left: Column, right: Column) -> Column:
        if self.aggregate is F.sum:
            return F.coalesce(left + right, left, right)
        return {F.min: F.least, F.max: F.greatest}[self.aggregate](left, right)


Aggregations = Mapping[str, Aggregation]
Events = DataFrame | Column


def with_earlier(
    rows: DataFrame,
    events: Events,
    keys: Sequence[str],
    is_hot: Column | None = None,
    **summaries: Aggregation
) -> DataFrame:
    """Add aggregates of the events at or before each row. Pass ``is_hot`` to skip ``detect_hot_keys``."""
    return _with_cumulative_aggregates(
        rows, events, keys, F.unix_micros("at"), is_hot, summaries
    )


def with_later(
    rows: DataFrame,
    events: Events,
    keys: Sequence[str],
    is_hot: Column | None = None,
    **summaries: Aggregation
) -> DataFrame:
    """Add aggregates of the events at or after each row. Pass ``is_hot`` to skip ``detect_hot_keys``."""
    return _with_cumulative_aggregates(
        rows, events, keys, -F.unix_micros("at"), is_hot, summaries
    )


def with_following(
    rows: DataFrame,
    events: Events,
    keys: Sequence[str],
    horizon: int,
    **summaries: Aggregation
) -> DataFrame:
    """Add aggregates of the events from each row's timestamp through ``horizon`` microseconds later.

    Time is bucketed into periods of length ``horizon``, so each row's range covers the remainder of its
    period and the start of the next. The rows must be distinct.
    """
    is_row = ~events if isinstance(events, Column) else F.lit(True)

    def with_period(df: DataFrame, offset_micros: Column | int = 0) -> DataFrame:
        return df.withColumn("at", add_micros("at", offset_micros)).withColumn(
            "_period", time_bucket("at", horizon)
        )

    is_hot = _detect_hot_periods(rows, events, keys, time_bucket("at", horizon))
    events = events if isinstance(events, Column) else with_period(events)
    keys = [*keys, "_period"]
    current_period_df = with_later(with_period(rows), events, keys, is_hot, **summaries)
    next_period_df = with_earlier(
        with_period(rows, F.when(is_row, horizon).otherwise(0)),
        events,
        keys,
        is_hot,
        **summaries
    )
    return (
        current_period_df.union(with_period(next_period_df, -horizon))
        .groupBy(*rows.columns)
        .agg(*_aggregate_columns(summaries))
    )


def _detect_hot_periods(
    rows: DataFrame, events: Events, keys: Sequence[str], period: Column
) -> Column:
    """Detect hot (key, period) pairs. Rows count in their own period and the next, so one pass serves both sorts."""
    combined_df = _union_rows_and_events(
        rows.withColumn("_position", period), events, keys, period, {}
    )
    periods = F.sequence(
        "_position", F.col("_position") + F.when(F.col("_is_row"), 1).otherwise(0)
    )
    return detect_hot_keys(
        combined_df.withColumn("_period", F.explode_outer(periods)), [*keys, "_period"]
    )


def _aggregate_columns(summaries: Aggregations) -> list[Column]:
    return [agg.aggregate(name).alias(name) for name, agg in summaries.items()]


def _running_aggregates(
    summaries: Aggregations, window: WindowSpec
) -> dict[str, Column]:
    return {name: agg.aggregate(name).over(window) for name, agg in summaries.items()}


def _union_rows_and_events(
    rows: DataFrame,
    events: Events,
    keys: Sequence[str],
    sort_key: Column,
    summaries: Aggregations,
):
    if isinstance(events, Column):
        row_columns = {
            name: F.when(~events, F.col(name))
            for name in rows.columns
            if name not in keys
        }
        event_columns = {
            name: F.when(events, agg.value) for name, agg in summaries.items()
        }
        helper_columns = {"_position": sort_key, "_is_row": ~events}
        return rows.filter(~events | F.isnotnull("at")).withColumns(
            row_columns | helper_columns | event_columns
        )
    event_values = events.filter(F.isnotnull("at")).select(
        *keys,
        sort_key.alias("_position"),
        *(agg.value.alias(name) for name, agg in summaries.items())
    )
    return union_all([rows.withColumn("_is_row", F.lit(True)), event_values])


def _with_cumulative_aggregates(
    rows: DataFrame,
    events: Events,
    keys: Sequence[str],
    sort_key: Column,
    is_hot: Column | None,
    summaries: Aggregations,
) -> DataFrame:
    """Add cumulative aggregates. Hot keys are bucketed by minute, then merged with the aggregate of preceding buckets."""
    combined_df = _union_rows_and_events(
        rows.withColumn("_position", sort_key), events, keys, sort_key, summaries
    )
    is_hot = detect_hot_keys(combined_df, keys) if is_hot is None else is_hot
    combined_df = combined_df.withColumn(
        "_slot", F.when(is_hot, floor_div(F.col("_position"), MINUTE)).otherwise(0)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggs = F.struct(
        *(
            value.alias(name)
            for name, value in _running_aggregates(summaries, preceding_window).items()
        )
    )
    buckets_df = (
        combined_df.filter(is_hot)
        .groupBy(*keys, "_slot")
        .agg(*_aggregate_columns(summaries))
    )
    merged_aggs = {
        name: agg.merge(F.col(name), F.col("_before")[name])
        for name, agg in summaries.items()
    }
    return (
        combined_df.withColumns(
            _running_aggregates(
                summaries, Window.partitionBy(*keys, "_slot").orderBy("_position")
            )
        )
        .filter("_is_row")
        .join(
            buckets_df.select(*keys, "_slot", preceding_aggs.alias("_before")),
            [*keys, "_slot"],
            "left",
        )
        .withColumns(merged_aggs)
        .select(*rows.columns, *summaries)
    )
