"""Tests for stored tables and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ludomart.operators.months import append_and_merge, months_spanned, upsert
from ludomart.schemas import TIMESTAMP, TEXT, schema_of
from ludomart.scratch import materialize, scratch_scope, get_scratch_root
from ludomart.session import run_concurrently
from ludomart.sources.stored import BatchId, StoredTable
from tests.support import at, settings, to_sorted_tuples, write_rows

EVENTS_SCHEMA = schema_of(id=TEXT, at=TIMESTAMP)


@pytest.fixture
def table(warehouse):
    return warehouse.table("raw", "events", EVENTS_SCHEMA, event_time="at")


@pytest.fixture
def events(spark):
    return lambda **times: spark.createDataFrame(
        [(event_id, at(ts)) for event_id, ts in times.items()], EVENTS_SCHEMA
    )


def ids(df) -> str:
    return "".join(row[0] for row in to_sorted_tuples(df.select("id")))


def local_files(df) -> list[Path]:
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def test_append_resolves_columns_by_name(table, events):
    assert (
        table.append(events(a="2024-01-31").select(F.lit(1).alias("extra"), "at", "id"))
        == 1
    )
    assert to_sorted_tuples(table.read()) == [("a", at("2024-01-31"))]


@pytest.mark.parametrize("tasks", [4, 64])
def test_append_writes_one_time_sorted_file_per_partition(spark, table, tasks):
    df = spark.range(59 * 24).select(
        F.col("id").cast("string"), F.timestamp_seconds(F.col("id") * 3600).alias("at")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        assert table.append(df.repartition(tasks)) == 59 * 24

    assert (
        table.months() == ["1970-01", "1970-02"] and len(table.read().inputFiles()) == 2
    )
    for file in local_files(table.read()):
        timestamps = pq.read_table(file)["at"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_append_is_idempotent_per_batch_id(table, events):
    for batch_number in (0, 0, 1, 1):
        assert (
            table.append(events(a="2024-01-01"), BatchId("writer", batch_number)) == 1
        )
    assert ids(table.read()) == "aa"


def test_upsert_preserves_unaffected_partitions_and_drops_empty_ones(table, events):
    table.append(events(a="2024-01-05", b="2024-02-05", c="2024-03-05"))
    january_dir = table.folders()[0]
    snapshot_df = table.read()
    updates_df = events(b="2024-03-01")
    upsert(table, updates_df, updates_df.select("id"), ["2024-02", "2024-03"])

    assert table.months() == ["2024-01", "2024-03"]
    assert january_dir in table.folders()
    assert ids(table.read(["2024-03"])) == "bc"
    assert ids(snapshot_df.filter(F.month("at") == 2)) == "b"


def test_failed_rewrite_leaves_table_unchanged(table, events):
    table.append(events(a="2024-01-05", b="2024-02-05"))
    with pytest.raises(PySparkException):
        table.rewrite(
            lambda df: df.filter(F.assert_true(F.col("id") == "a").isNull()),
            regroup=False,
        )
    assert ids(table.read()) == "ab"
    # Until the next commit, orphaned files are indistinguishable from an in-progress write.
    assert table.superseded_folders() == []
    table.append(events(c="2024-03-05"))
    assert len(table.superseded_folders()) == 1


def test_rewrite_fails_on_concurrent_commit(table, events):
    def transform_with_concurrent_append(df):
        table.append(events(a="2024-01-01"))
        return events(b="2024-01-01")

    with pytest.raises(FileExistsError):
        table.rewrite(transform_with_concurrent_append)
    assert ids(table.read()) == "a"


def test_read_resolves_latest_of_many_commits(table, events):
    for _ in range(37):
        table.truncate()
    table.append(events(a="2024-01-01"))
    assert ids(table.read()) == "a"


def test_external_files_are_never_modified_or_listed_as_superseded(
    warehouse, table, events, tmp_path
):
    external_file = tmp_path / "adopted.parquet"
    with pytest.raises(FileNotFoundError):
        table.create([str(external_file)])
    write_rows(external_file, EVENTS_SCHEMA, [("a", "2024-01-05"), ("b", "2024-02-05")])
    table.create([str(external_file)])
    assert ids(table.read(["2024-02"])) == "b"

    for _ in range(2):
        table.rewrite(lambda df: df, ["2024-02"])
    assert ids(table.read()) == "ab" and external_file.exists()
    (superseded_dir,) = warehouse.superseded_folders()
    assert superseded_dir.startswith(table.path) and superseded_dir.endswith(
        "year_month=2024-02"
    )


def test_copied_table_reads_from_new_location(
    spark, warehouse, table, events, tmp_path
):
    table.append(events(a="2024-01-01"))
    shutil.copytree(f"{warehouse.root}/raw/events", tmp_path / "twin")
    copy_df = StoredTable(
        spark, str(tmp_path / "twin"), EVENTS_SCHEMA, event_time="at"
    ).read()
    assert ids(copy_df) == "a" and all(
        "/twin/" in file for file in copy_df.inputFiles()
    )


@pytest.mark.parametrize("event_time", ["at", None])
def test_appends_are_compacted_at_threshold(warehouse, events, event_time):
    table = warehouse.table("raw", "events", EVENTS_SCHEMA, event_time=event_time)
    for batch_number in (0, 1, 2, 2):
        append_and_merge(
            table, events(a="2024-01-01"), BatchId("stream", batch_number), appends=3
        )
    assert ids(table.read()) == "aaa" and len(table.folders()) == 1
    append_and_merge(
        table,
        events(b="2024-01-02"),
        BatchId("stream", 3),
        appends=2,
        merge=lambda df: df.distinct(),
    )
    assert ids(table.read()) == "ab"


def test_months_spanned_includes_endpoints_and_existing_partitions_in_range(
    spark, table, events
):
    table.append(events(a="2023-01-01", b="2024-03-01", c="2025-01-01"))
    spans_df = spark.createDataFrame(
        [(at("2024-01-31"), at("2024-06-01"))], ["first_at", "last_at"]
    )
    assert months_spanned(spans_df, table) == ["2024-01", "2024-03", "2024-06"]


def test_scratch_scope_deletes_only_scoped_files(spark):
    outer_files = local_files(materialize(spark.range(3)))
    with scratch_scope(spark) as materialize_in_outer_scope:
        outer_files += local_files(materialize_in_outer_scope(spark.range(3)))
        (scoped_files,) = run_concurrently(
            spark, lambda df: local_files(materialize(df)), [spark.range(3)]
        )
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert all(file.exists() for file in outer_files) and not any(
        file.exists() for file in scoped_files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=context
    )
    assert get_scratch_root(configured_spark) == "hdfs:///scratch"
