"""Column expressions for operator inputs, and helpers for computing new columns over Arrow batches."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ludomart.llm.arrays import iter_batch_ranges
from ludomart.llm.runtime import release_memory, ship_code


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 with U+FFFD and null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def is_finite_vector(vector: Column) -> Column:
    """Return true if every array element is a finite number, and false or null otherwise."""
    return F.forall(vector, lambda component: F.abs(component) < math.inf)


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns except ``excluded``, quoting their names to handle special characters."""
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate deterministically, keeping the maximum row per key by comparing the other columns in order."""
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*columns_except(df, key))).alias("row"))
        .select(key, "row.*")
    )


def map_column_in_batches(
    df: DataFrame,
    passthrough_cols: Sequence[str | Column],
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    output_ddl: str,
    step_bytes: int = 2**20,
) -> DataFrame:
    """Apply ``batch_fn`` to ``input_col`` and return ``passthrough_cols`` followed by the ``output_ddl`` columns.

    ``batch_fn`` receives about ``step_bytes`` of input per call, which bounds its memory usage.
    """
    ship_code(df.sparkSession)
    input_df = df.select(*passthrough_cols, input_col)
    schema = StructType([*input_df.schema[:-1], *StructType.fromDDL(output_ddl)])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_batch_ranges(
                _estimate_byte_sizes(batch.columns[-1]), step_bytes
            ):
                *passthrough_arrays, values = batch[start:end].columns
                yield pa.record_batch(
                    [*passthrough_arrays, *batch_fn(values)], names=schema.names
                )
            release_memory()

    return input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns)))).mapInArrow(
        map_batches, schema
    )


def apply_numeric_udf(
    spark: SparkSession,
    input_col: Column,
    batch_fn: Callable[[pa.Array], np.ndarray],
    step_bytes: int = 2**20,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF returning doubles. Filtering on the result keeps other columns in the JVM."""
    ship_code(spark)

    @F.arrow_udf(DoubleType())
    def run(values: pa.Array) -> pa.Array:
        results = np.empty(len(values))
        for start, end in iter_batch_ranges(_estimate_byte_sizes(values), step_bytes):
            results[start:end] = batch_fn(values[start:end])
        release_memory()
        return pa.array(results)

    return run(input_col)


def _estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if pa.types.is_struct(values.type):
        return sum(_estimate_byte_sizes(field) for field in values.flatten())
    if pa.types.is_list(values.type):
        return (
            8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
            + 8
        )
    if values.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 8
    return np.full(len(values), 8)
