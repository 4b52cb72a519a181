"""Exact ranks within groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomart.functions.times import floor_div
from ludomart.operators.joins import broadcast_if_small, lookup_join
from ludomart.scratch import materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so this scales to groups of any size.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_quantile_scores(
    df: DataFrame,
    group_col: str,
    measures: Mapping[str, tuple[Column, int]],
    levels: int,
) -> DataFrame:
    """Add the quantile score ``1 + floor(levels * smaller / size)`` for each measure.

    ``smaller`` counts the group's rows with a strictly smaller value. ``measures`` maps each score
    column name to an integer-valued expression and a bucket width. ``df`` is read three times.

    A score increases just above each of ``levels - 1`` order statistics, so only those cutoffs are
    computed and no group is fully sorted: a histogram locates the bucket containing each cutoff, and
    only the distinct values in those buckets are sorted.
    """
    measure_structs = [
        F.struct(
            F.lit(name).alias("score"),
            floor_div(value.cast("long"), width).alias("bucket"),
            value.cast("long").alias("value"),
        )
        for name, (value, width) in measures.items()
    ]
    cutoffs = (
        _order_statistics(
            df.select(group_col, F.inline(F.array(*measure_structs))),
            [group_col, "score"],
            levels,
        )
        .groupBy(group_col)
        .agg(
            *(
                F.collect_list(F.when(F.col("score") == name, F.col("value"))).alias(
                    name
                )
                for name in measures
            )
        )
    )

    def compute_score(name: str, value: Column) -> Column:
        return 1 + sum(
            (value > F.get(name, level)).cast("int") for level in range(levels - 1)
        )

    with_cutoffs = lookup_join(df, broadcast_if_small(materialize(cutoffs)), group_col)
    return with_cutoffs.withColumns(
        {name: compute_score(name, value) for name, (value, _) in measures.items()}
    )


def _order_statistics(values: DataFrame, keys: Sequence[str], levels: int) -> DataFrame:
    """Return the ``value`` at rank ``ceil(size * level / levels)`` for each key and ``1 <= level < levels``."""
    count = F.col("count")
    rank = F.col("rank")
    key_window = Window.partitionBy(*keys)
    buckets = materialize(
        values.groupBy(*keys, "bucket")
        .count()
        .withColumns(
            {
                "below": F.sum(count).over(key_window.orderBy("bucket")) - count,
                "size": F.sum(count).over(key_window),
            }
        )
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(levels - 1))))
        .withColumn(
            "rank",
            floor_div(F.col("level") * F.col("size") + levels - 1, levels)
            - F.col("below"),
        )
        .filter(rank.between(1, count))
        .select(*keys, "bucket", "level", "rank")
    )
    return (
        lookup_join(values, broadcast_if_small(buckets), *keys, "bucket", how="inner")
        .groupBy(*keys, "level", "rank", "value")
        .count()
        .withColumn(
            "reached",
            F.sum(count).over(Window.partitionBy(*keys, "level").orderBy("value")),
        )
        .filter(rank.between(F.col("reached") - count + 1, F.col("reached")))
    )
