"""Every query with a reference SQL statement returns exactly the same result as that statement."""

import pytest

from ludomart.catalog import QUERIES, statement_of
from tests.support import assert_frames_equal, data_folder, run_sql, settings

pytestmark = pytest.mark.parametrize(
    "query", list(filter(statement_of, QUERIES.values()))
)


def assert_matches_sql(spark, query, folder: str) -> None:
    assert_frames_equal(query(spark, folder), run_sql(folder, statement_of(query)))


def test_matches_sql_on_sample_tables(spark, query):
    assert_matches_sql(spark, query, data_folder("sf0.01"))


def test_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, query, awkward_export, as_if_large
):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_matches_sql(spark, query, awkward_export)


def test_matches_sql_on_empty_tables(spark, query, empty_export):
    assert_matches_sql(spark, query, empty_export)
