"""Distributed prefix sums over a whole DataFrame."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomart.scratch import materialize


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str | Column], weight: Column
) -> tuple[DataFrame, int]:
    """Add ``before``, the exclusive prefix sum of the integer ``weight``, and return the result and grand total.

    Rows are range-partitioned on ``order_by``, and each partition is summed independently. ``order_by``
    should end in a unique key so that frequent values cannot skew a partition. ``df`` is scanned twice.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight.cast("long")}
        )
    )
    partition_totals = dict(
        sorted(partitioned.groupBy("_range").sum("_weight").collect())
    )
    *offsets, total = accumulate(partition_totals.values(), initial=0)
    # Small enough to broadcast: one row per shuffle partition.
    offset_table = pa.table(
        {
            "_range": pa.array(partition_totals, pa.int32()),
            "_earlier": pa.array(offsets, pa.int64()),
        }
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = partitioned.join(
        F.broadcast(df.sparkSession.createDataFrame(offset_table)), "_range"
    ).withColumn(
        "before",
        F.col("_earlier") + F.sum("_weight").over(running_window) - F.col("_weight"),
    )
    return summed.drop("_range", "_weight", "_earlier"), total
