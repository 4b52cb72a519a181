"""Detect hot keys that have too many rows to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row count above which a key may be treated as hot.
HOT_ROWS = 20_000
BUCKETS = 2**17
MAX_HOT_BUCKETS = 2**12


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching all hot keys, plus the few other keys that share their hash buckets.

    Any unmatched key has at most ``HOT_ROWS`` rows or 1/4096 of all rows. Detection takes one scan
    of the key columns and shuffles only the bucket counts. If there are no hot keys, the predicate
    is constant and Spark prunes the branch of the plan that handles them.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))
    hot_counts = (
        rows.groupBy(bucket.alias("bucket")).count().filter(F.col("count") > HOT_ROWS)
    )
    hot_buckets = [
        row.bucket
        for row in hot_counts.orderBy(F.desc("count")).limit(MAX_HOT_BUCKETS).collect()
    ]
    return bucket.isin(hot_buckets) if hot_buckets else F.lit(False)
