"""Operators over each key's events in time order.

A window over all of a key's events would put a hot key into one task. These operators split time
into buckets, process each (key, bucket) pair in parallel, and sort only the bucket summaries per key.
Each key has at most one summary row per time bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomart.functions.times import DAY, HOUR, MINUTE, SECOND, floor_div, time_bucket
from ludomart.operators.joins import lookup_join
from ludomart.operators.skew import detect_hot_keys


def peak_concurrency(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return each key's ``peak`` concurrency, when it was first reached (``peak_at``) and interval count (``spans``).

    Intervals are half-open: the start is inclusive and the end is exclusive.
    """
    boundary_events = F.array(
        F.struct(F.col(start_col).alias("at"), F.lit(1).alias("step")),
        F.struct(F.col(end_col).alias("at"), F.lit(-1).alias("step")),
    )
    delta = F.col("step")
    bucket_summaries = (
        intervals.select(key, F.inline(boundary_events))
        .groupBy(key, "at")
        .agg(F.sum(delta).alias("step"), F.count_if(delta > 0).alias("spans"))
        .withColumn("slot", time_bucket("at", HOUR))
        .withColumn(
            "level", F.sum(delta).over(Window.partitionBy(key, "slot").orderBy("at"))
        )
        .withColumn("peak", F.max("level").over(Window.partitionBy(key, "slot")))
        .groupBy(key, "slot", "peak")
        .agg(
            F.sum(delta).alias("step"),
            F.sum("spans").alias("spans"),
            F.min(F.when(F.col("level") == F.col("peak"), F.col("at"))).alias("at"),
        )
    )
    active_before_bucket = (
        F.sum(delta).over(Window.partitionBy(key).orderBy("slot")) - delta
    )
    return (
        bucket_summaries.withColumn("level", active_before_bucket + F.col("peak"))
        .withColumn("peak", F.max("level").over(Window.partitionBy(key)))
        .groupBy(key, "peak")
        .agg(
            F.min(F.when(F.col("level") == F.col("peak"), F.col("at"))).alias(
                "peak_at"
            ),
            F.sum("spans").alias("spans"),
        )
    )


def _ceil_to_multiple(micros: Column, width: int) -> Column:
    return micros + F.pmod(-micros, F.lit(width))


def daily_coverage(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return the microseconds covered per key and UTC ``day``, both net (overlaps counted once) and gross."""
    start_micros = F.unix_micros(start_col)
    end_micros = F.unix_micros(end_col)
    day = F.col("day")
    segment_start = F.col("begins")
    segment_end = F.col("ends")
    segments = intervals.withColumn(
        "day",
        F.explode(
            F.sequence(floor_div(start_micros, DAY), floor_div(end_micros - 1, DAY))
        ),
    ).select(
        key,
        "day",
        F.greatest(start_micros, day * DAY).alias("begins"),
        F.least(end_micros, (day + 1) * DAY).alias("ends"),
    )
    # Segments that contain the same instant overlap, so a plain aggregation can merge them. This leaves
    # one row per minute or second of the day, regardless of how many intervals the key has.
    boundaries = [_ceil_to_multiple(segment_start, width) for width in (MINUTE, SECOND)]
    merge_point = F.coalesce(
        *(F.when(boundary <= segment_end, boundary) for boundary in boundaries),
        segment_start
    )
    merged = segments.groupBy(key, "day", merge_point.alias("touched")).agg(
        F.min(segment_start).alias("begins"),
        F.max(segment_end).alias("ends"),
        F.sum(segment_end - segment_start).alias("gross"),
    )
    preceding_window = (
        Window.partitionBy(key, "day")
        .orderBy("begins")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        segment_end
        - F.greatest(segment_start, F.max(segment_end).over(preceding_window)),
        F.lit(0),
    )
    return (
        merged.withColumn("net", newly_covered)
        .groupBy(key, "day")
        .agg(F.sum("net").alias("net_micros"), F.sum("gross").alias("gross_micros"))
        .withColumn("day", F.date_from_unix_date(day.cast("int")))
    )


def consecutive_pairs(
    events: DataFrame, key: str, time_col: str, tie_break_col: str, value_col: str
) -> DataFrame:
    """Pair each event's value (``later``) with the previous event's value for the same key (``earlier``).

    ``earlier`` is null for a key's first event. ``value_col`` must not contain nulls. Events with equal
    timestamps are ordered by ``tie_break_col``. Only hot keys are split into time buckets.
    """
    is_hot = detect_hot_keys(events, [key])
    bucketed = events.withColumn(
        "slot", F.when(is_hot, time_bucket(time_col, MINUTE)).otherwise(0)
    )
    previous_bucket_values = (
        bucketed.filter(is_hot)
        .groupBy(key, "slot")
        .agg(F.max_by(value_col, F.struct(time_col, tie_break_col)).alias("last"))
        .select(
            key,
            "slot",
            F.lag("last")
            .over(Window.partitionBy(key).orderBy("slot"))
            .alias("before_slot"),
        )
    )
    return (
        bucketed.withColumn(
            "earlier",
            F.lag(value_col).over(
                Window.partitionBy(key, "slot").orderBy(time_col, tie_break_col)
            ),
        )
        .join(previous_bucket_values, [key, "slot"], "left")
        .select(
            F.coalesce("earlier", "before_slot").alias("earlier"),
            F.col(value_col).alias("later"),
        )
    )


def with_islands(
    intervals: DataFrame, key: str, start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    """Add ``island_start`` and ``island_end`` to each interval (gaps and islands).

    An island is a maximal run of a key's intervals in which each starts at most ``max_gap`` microseconds
    after all earlier ones have ended. Hot keys are split into time buckets of width ``max_gap``, since
    intervals that start in the same bucket always belong to the same island.
    """
    is_hot = detect_hot_keys(intervals, [key])
    bucketed = intervals.filter(is_hot).withColumn(
        "slot", time_bucket(start_col, max_gap)
    )
    bucket_bounds = bucketed.groupBy(key, "slot").agg(
        F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)
    )
    hot_islands = lookup_join(
        bucketed,
        _assign_islands(bucket_bounds, key, start_col, end_col, max_gap).drop(
            start_col, end_col
        ),
        key,
        "slot",
    ).drop("slot")
    return _assign_islands(
        intervals.filter(~is_hot), key, start_col, end_col, max_gap
    ).unionByName(hot_islands)


def _assign_islands(
    intervals: DataFrame, key: str, start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    ordered_window = Window.partitionBy(key).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_window = Window.partitionBy(key, "island")
    return (
        intervals.withColumn(
            "opens",
            F.unix_micros(start_col) > F.unix_micros(max_previous_end) + max_gap,
        )
        .withColumn("island", F.count_if("opens").over(ordered_window))
        .withColumns(
            {
                "island_start": F.min(start_col).over(island_window),
                "island_end": F.max(end_col).over(island_window),
            }
        )
        .drop("opens", "island")
    )
