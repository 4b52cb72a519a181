"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ludomart import Shop, open_shop
from ludomart.catalog import QUERIES
from ludomart.defaults import NEXT_RUN, NEXT_SINCE
from ludomart.operators import joins
from ludomart.operators.versions import latest
from ludomart.plans.load import extract
from ludomart.plans.marts import (
    GAME_ATTRIBUTES,
    build_mart,
    read_mart_date_range,
    read_mart,
    with_game_attributes,
)
from ludomart.schemas import (
    PURCHASES,
    REVIEWS,
    SALES_MART,
    SESSION_MART,
    SESSIONS,
    TABLES,
)
from ludomart.scratch import materialize
from ludomart.sources.exports import Export
from tests.support import data_folder, get_executed_plan, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def shop(spark) -> Shop:
    return open_shop(spark, data_folder("sf0.001"))


def test_extract_pushes_down_time_filter_and_prunes_columns(shop):
    plan = get_executed_plan(extract(shop, REVIEWS, NEXT_SINCE))
    assert (
        "GreaterThanOrEqual(created_at" in plan
        and "body" not in plan
        and "Exchange" not in plan
    )


def test_partial_deduplication_runs_before_shuffle(shop):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(latest(shop.history(SESSIONS))),
    )


def test_report_joins_only_required_dimensions(shop):
    files = read_mart(shop, SALES_MART, "genre_name", "price_paid").inputFiles()
    assert {file.rpartition("/")[2] for file in files} == {
        "raw_purchases.parquet",
        "games.parquet",
        "genres.parquet",
    }


def test_date_range_read_prunes_month_partitions(shop):
    sandbox = shop.sandbox(*TABLES)
    build_mart(sandbox, SESSION_MART, NEXT_RUN)
    files = read_mart_date_range(
        sandbox, SESSION_MART, date(2025, 6, 30), date(2025, 8, 1)
    ).inputFiles()
    assert {re.search("year_month=(.*)/", file)[1] for file in files} == {
        "2025-06",
        "2025-07",
        "2025-08",
    }


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [(2**22, True), (2**21, False), (2**10, False)]
)
def test_catalog_is_broadcast_only_within_size_limit(
    spark, shop, monkeypatch, limit, is_broadcast
):
    # The decoded size is about 1.2 MB for games alone, and about 2.3 MB with their genres and developers.
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            with_game_attributes(shop.live(PURCHASES), shop, *GAME_ATTRIBUTES)
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_small_file_with_large_decoded_size_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2**20)
    df = materialize(
        spark.range(0, 2000, numPartitions=1).withColumn("title", F.lit("x" * 5000))
    )
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())
        < 2**16
    )
    assert not joins.is_broadcastable(df) and joins.is_broadcastable(df.select("id"))


def test_lookup_join_against_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 300_000, numPartitions=8).select(
        F.greatest("id", F.lit(250_000)).alias("key"), "id"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST | low_skew_thresholds):
        assert "skew=true" in get_executed_plan(
            joins.lookup_join(df, df.groupBy("key").count(), "key").groupBy().sum()
        )


@pytest.mark.parametrize(
    "query", [query for query in QUERIES.values() if ".reports." in query.__module__]
)
def test_report_avoids_cartesian_products_and_row_wise_python_udfs(spark, shop, query):
    plan = query(spark, shop)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


class FlakyExport(Export):
    """Export whose read tasks fail after their last row on the first attempt and succeed on retry."""

    def read(self, table):
        def fail_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

        return super().read(table).mapInArrow(fail_first_attempt, table.schema)
