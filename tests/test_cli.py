"""End-to-end CLI tests, from creating a warehouse to querying it."""

import pytest

from ludomart.catalog import QUERIES, statement_of
from ludomart.cli import main
from ludomart.schemas import PURCHASES, REVIEWS, SALES_MART
from tests.shops import SMALL_SHOP
from tests.support import assert_frames_equal, run_sql, to_sorted_tuples, write_rows


@pytest.fixture
def command(spark, warehouse):
    return lambda source, *args: main(
        [*args, "--source", source, "--warehouse", warehouse.root], spark
    )


def test_load_maintenance_and_sql_commands(
    spark, command, shop_with, warehouse, tmp_path, capsys
):
    source = shop_with().source.folder
    output = str(tmp_path / "result")
    command(source, "run", "--run-time", "2024-03-12T03:00")
    command(
        source,
        "run",
        "--step",
        "raw",
        "--since",
        "2024-01-01",
        "--run-time",
        "2024-03-13",
    )
    assert warehouse.mart(SALES_MART).read().count() == 2
    command(source, "update")
    command(source, "compact", "purchases")
    command(
        shop_with(purchases=SMALL_SHOP["purchases"][:3]).source.folder,
        "remove-deleted",
        "purchases",
    )
    assert warehouse.raw(PURCHASES).read().count() == 3
    command(source, "roll-back", "2024-03-14")
    assert warehouse.mart(SALES_MART).read().count() == 3

    statement = "SELECT id FROM mart_fact_purchases WHERE array_contains(platform, :on) AND purchase_date >= :day"
    command(
        source,
        "sql",
        statement,
        "--set",
        "on=mac",
        "--set",
        "day=2024-01-31",
        "--output",
        output,
    )
    assert to_sorted_tuples(spark.read.parquet(output)) == [("p1",)]
    command(source, "tables")
    assert "fact_sessions" in capsys.readouterr().out
    command(source, "superseded")
    superseded_folders = set(capsys.readouterr().out.splitlines())
    assert superseded_folders and not any(
        superseded_folders & set(table.folders())
        for table in warehouse.tables().values()
    )


def test_query_on_imported_history_matches_reference_sql(
    spark, command, awkward_export, tmp_path
):
    command(awkward_export, "create", "--adopt", awkward_export)
    command(awkward_export, "run", "--step", "mart")
    command(
        awkward_export,
        "query",
        "top_games_by_month",
        "--set",
        "count=2",
        "--output",
        str(tmp_path / "top"),
    )
    statement = f"SELECT * FROM ({statement_of(QUERIES['top_games_by_month'])}) WHERE position <= 2"
    assert_frames_equal(
        spark.read.parquet(str(tmp_path / "top")), run_sql(awkward_export, statement)
    )


def test_admit_and_stream_commands(command, awkward_export, warehouse, tmp_path):
    command(awkward_export, "admit", "reviews")
    assert warehouse.accepted(REVIEWS).read().count() > 0
    write_rows(
        tmp_path / "landing" / "reviews" / "a.parquet",
        REVIEWS.schema,
        SMALL_SHOP["reviews"],
    )
    command(
        awkward_export, "stream", "load_reviews", "--landing", str(tmp_path / "landing")
    )
    assert warehouse.raw(REVIEWS).read().count() == 2


@pytest.mark.parametrize(
    "words",
    [["run", "--step", "both"], ["compact", "fact_reviews"], ["query", "everything"]],
)
def test_rejects_unknown_step_table_or_query(command, empty_export, words):
    with pytest.raises(SystemExit):
        command(empty_export, *words)


def test_unknown_parameter_error_lists_valid_parameters(command, empty_export):
    with pytest.raises(ValueError, match="platform"):
        command(empty_export, "query", "platform_purchases", "--set", "system=mac")
