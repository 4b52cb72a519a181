"""Stateful operators for streams with duplicate, updated and out-of-order rows.

Each operator pre-aggregates within Arrow batches of a few thousand rows, so even a heavily skewed key
shuffles few rows to its task. The state store holds one row per key.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Emit each ``key`` once, in the first batch that contains it. Rows sharing a key must be exact duplicates."""
    return _partial_min_by_key(df, [key]).dropDuplicates([key])


def descending_time_key(timestamp_col: str) -> Column:
    """Return a fixed-width string sort key that orders timestamps from latest to earliest."""
    return F.lpad(F.hex(F.unix_micros(timestamp_col).bitwiseXOR(2**63 - 1)), 16, "0")


def build_version_changelog(
    df: DataFrame, keys: Sequence[str], sort_keys: Sequence[Column], payload: Column
) -> DataFrame:
    """Build a changelog of each key's current version, defined as the first by the string ``sort_keys``.

    Emits the ``payload`` fields of a new current version with ``sign`` 1 and retracts the old with ``sign`` -1.
    The payload is serialized as JSON, so timestamps must be passed as numbers.

    State is held in a built-in aggregate to avoid a Python call per key. The aggregate does not expose its
    previous state, so it stores each of a key's pre-aggregated versions with its batch number.
    """
    version = F.concat(
        F.hex(F.concat(*sort_keys)), F.lit(" "), F.to_json(payload)
    ).alias("version")
    versions_by_key = _partial_min_by_key(
        df.select(*keys, version), keys, numbered=True
    ).groupBy(*keys)
    state_df = versions_by_key.agg(
        F.collect_set(F.struct("version", "_batch")).alias("arrivals"),
        F.max("_batch").alias("last"),
    )
    # The aggregate only emits keys present in the current batch, so their last batch is the current one.
    previous_versions = F.filter(
        "arrivals", lambda arrival: arrival["_batch"] < F.col("last")
    )["version"]
    transitions_df = state_df.select(
        F.array_min("arrivals.version").alias("gained"),
        F.array_min(previous_versions).alias("lost"),
    )
    changes_df = transitions_df.filter("NOT gained <=> lost")
    changelog_df = changes_df.selectExpr(
        "stack(2, gained, 1, lost, -1) AS (version, sign)"
    ).filter("version IS NOT NULL")
    decoded_payload = F.from_json(
        F.split("version", " ", 2)[1], df.select(payload).schema[0].dataType
    )
    return changelog_df.withColumn("values", decoded_payload).select("values.*", "sign")


def _partial_min_by_key(
    df: DataFrame, keys: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Take each non-key column's minimum per Arrow batch and key. ``numbered`` adds the stream's ``_batch`` number."""
    value_cols = [name for name in df.columns if name not in keys]
    schema = df.select(*keys, *value_cols).schema.toNullable()

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minimums = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "min") for name in value_cols])
            )
            minimums = minimums.rename_columns([*keys, *value_cols])
            if numbered:
                # Unlike batch timestamps, batch numbers always increase. A replayed batch keeps its number.
                batch_number = int(
                    TaskContext.get().getLocalProperty("streaming.sql.batchId")
                )
                minimums = minimums.append_column(
                    "_batch", pa.repeat(batch_number, len(minimums))
                )
            yield from minimums.to_batches()

    return df.mapInArrow(
        pre_aggregate, schema.add("_batch", "long") if numbered else schema
    )
