"""Helpers for building small exports and for comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, DecimalType, StructType, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema

from ludomart.schemas import CATALOG_REQUESTS, REQUESTS, TABLES

SCHEMAS = {table.name: table.schema for table in (*TABLES, REQUESTS, CATALOG_REQUESTS)}
SCHEMAS |= {f"raw_{table.name}": table.raw_schema for table in TABLES}


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample exports sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _coerce_value(value, data_type: DataType):
    if not isinstance(value, str):
        return value
    parsers = {TimestampType: at, DateType: date.fromisoformat, DecimalType: Decimal}
    return parsers.get(type(data_type), str)(value)


def write_rows(path: Path | str, schema: StructType, rows) -> None:
    """Write dicts or tuples in schema order to Parquet. Timestamps, dates and decimals may be given as strings."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    typed_records = [
        {
            field.name: _coerce_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in records
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_records, to_arrow_schema(schema)), path)


def write_export(folder: Path, **tables) -> str:
    """Write an export from rows keyed by table name and return its path. Omitted tables are empty."""
    assert set(tables) <= set(SCHEMAS)
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return pa.table(connection.sql(statement))


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that ignores floats and nulls."""

    def sort_key(row: tuple) -> list[str]:
        exact_values = [
            value for value in row if not isinstance(value, float) and value is not None
        ]
        return [
            str(value.timestamp() if isinstance(value, datetime) else value)
            for value in exact_values
        ]

    return sorted((tuple(row.values()) for row in to_records(data)), key=sort_key)


def _kind(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def assert_frames_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order."""
    table = actual.toArrow()
    assert [(field.name, _kind(field.type)) for field in table.schema] == [
        (field.name, _kind(field.type)) for field in expected.schema
    ]
    assert table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(table), to_sorted_tuples(expected)
    ):
        for actual_value, expected_value in zip(actual_row, expected_row):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            assert (
                math.isclose(actual_value, expected_value, rel_tol=1e-9)
                if both_floats
                else actual_value == expected_value
            ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session config values and restore them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` metrics for the block's jobs, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_stages_newest_first() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    ):
        metrics["rows_read"] += stage.inputRecords()
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()
        metrics["bytes_shuffled"] += stage.shuffleWriteBytes()
