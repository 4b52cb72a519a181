"""Joins and unions."""

import math
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.session import enable_skew_join_optimization
from ludomart.sources.files import get_size_and_mtime

# Maximum decoded size, in bytes, of a DataFrame that gets a broadcast hint.
BROADCAST_BYTES = 64 * 2**20
# Number of tasks over which a salted key is spread.
SALT_BUCKETS = 32
# Maximum number of 64-bit words in a bitmap of hashed keys. Caps its broadcast size regardless of key count.
BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class _SizeCacheKey:
    """Cache key identifying a DataFrame by its plan and file metadata, so that a catalog is measured only once."""

    plan: int
    files: tuple
    rows: DataFrame = field(compare=False)


class _SizeEstimate(NamedTuple):
    """Row count, with upper bounds on the total decoded size and the largest row size, in bytes."""

    rows: float = math.inf
    total: float = math.inf
    widest: float = math.inf


@lru_cache(maxsize=64)
def _measure_size(measured: _SizeCacheKey) -> _SizeEstimate:
    """Measure a DataFrame, bounding each row's size by its JSON length plus 16 bytes per field and element."""
    json_df = measured.rows.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("text")
    )
    row_bytes = F.octet_length("text") + 16 * (
        F.size(F.split("text", ",")).cast("long") + 1
    )
    return _SizeEstimate(
        *(
            value or 0
            for value in json_df.agg(
                F.count("*"), F.sum(row_bytes), F.max(row_bytes)
            ).first()
        )
    )


def _estimate_size(rows: DataFrame) -> _SizeEstimate:
    """Estimate the decoded size of ``rows``.

    Large inputs are treated as unbounded without being read. Small files can decode to any size, so
    their rows are measured.
    """
    files, disk_bytes = [], 0
    for path in sorted(rows.inputFiles()):
        size, mtime = get_size_and_mtime(rows.sparkSession, unquote(path))
        files.append((path, size, mtime))
        if (disk_bytes := disk_bytes + size) > BROADCAST_BYTES:
            return _SizeEstimate()
    return (
        _measure_size(_SizeCacheKey(rows.semanticHash(), tuple(files), rows))
        if files
        else _SizeEstimate()
    )


def is_broadcastable(rows: DataFrame, *parents: DataFrame) -> bool:
    """Return whether ``rows`` fits in a broadcast, even if every row is joined to the widest row of each parent."""
    size = _estimate_size(rows)
    return (
        size.total
        + sum(size.rows * _estimate_size(parent).widest for parent in parents)
        <= BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough; otherwise let Spark choose the join strategy."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def lookup_join(
    rows: DataFrame, other: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to ``other``, which has few rows per key.

    No join hint is set: Spark broadcasts ``other`` if its runtime size allows, and otherwise splits
    the skewed partitions of ``rows``. Splitting requires both sides to come directly from a shuffle,
    but ``other`` is often already partitioned by an aggregation or window on the key. Wrapping the
    key in a no-op expression hides that partitioning, so skew join optimization can still apply.
    """
    enable_skew_join_optimization(rows.sparkSession)
    return rows.join(
        other.withColumn(keys[0], F.greatest(keys[0], keys[0])), list(keys), how
    )


def sparse_lookup_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a left, semi or anti ``lookup_join`` where few ``rows`` have a match.

    ``key`` must have the same type on both sides. If ``other`` cannot be broadcast, a bitmap of its
    hashed keys (a single-hash Bloom filter) is broadcast instead. Only rows whose bit is set are
    shuffled for the join, since the rest cannot match.
    """
    if is_broadcastable(other):
        return rows.join(F.broadcast(other), key, how)
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        other.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    might_match = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    joined = lookup_join(
        rows.join(bitmap, might_match, "left_semi"), other, key, how=how
    )
    return (
        joined
        if how == "left_semi"
        else union_all([joined, rows.join(bitmap, might_match, "left_anti")])
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join stored ``rows``, which may be heavily duplicated, against a much smaller set of ``keys``.

    Duplicates compress so well that Spark, which detects skew by byte size, would leave them in one
    task. If the keys cannot be broadcast, rows are therefore salted by their input file split.
    """
    if is_broadcastable(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_anti")
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % SALT_BUCKETS)
    salted_keys = keys.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_rows.join(salted_keys, salted_keys.columns, "left_anti").drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
