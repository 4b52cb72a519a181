"""Load, maintain and query the warehouse of a shop that sells digital games."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ludomart.catalog import QUERIES, Query
from ludomart.functions.times import parse_day, parse_instant
from ludomart.plans import maintenance, updates
from ludomart.plans.admission import FIELDS, admit
from ludomart.plans.job import STEPS, run_job
from ludomart.plans.publish import publish
from ludomart.schemas import TABLES, USERS_AND_FACTS
from ludomart.scratch import scratch_scope
from ludomart.session import build_session
from ludomart.shop import Shop
from ludomart.sources.databases import sink_database, source_database
from ludomart.sources.exports import Export
from ludomart.sources.warehouse import Warehouse
from ludomart.streaming.catalog import STREAMS
from ludomart.streaming.runner import Landing

log = logging.getLogger(__name__)

# Query parameter parsers, keyed by the type of the parameter's default value.
_PARAMETER_PARSERS = {
    datetime: parse_instant,
    date: parse_day,
    int: int,
    tuple: lambda text: tuple(map(int, text.split(","))),
}


def _create(shop: Shop, arguments: argparse.Namespace) -> None:
    """Create the layers and their empty tables. With --adopt, seed the raw layer from the export's history."""
    for table in TABLES if arguments.adopt else ():
        export = Export(shop.spark, arguments.adopt, arguments.with_catalog)
        shop.warehouse.raw(table).create(export.history_paths(table))
    shop.warehouse.create()


def _run(shop: Shop, arguments: argparse.Namespace) -> None:
    """Load the source into the raw layer and rebuild the marts."""
    run_job(shop, arguments.step, arguments.since, arguments.run_time)


def _publish(shop: Shop, arguments: argparse.Namespace) -> None:
    """Insert new raw and mart rows into the analytic database."""
    publish(shop.warehouse, sink_database(shop.spark))


def _update(shop: Shop, arguments: argparse.Namespace) -> None:
    """Apply inserts, updates and deletes to the marts, rewriting only the affected monthly partitions."""
    updates.update_marts(shop, arguments.run_time)


def _roll_back(shop: Shop, arguments: argparse.Namespace) -> None:
    """Roll back a load run in the raw layer and the marts."""
    maintenance.roll_back(shop, arguments.stamp, arguments.run_time)


def _compact(shop: Shop, arguments: argparse.Namespace) -> None:
    """Keep only the latest version of each row in a raw table."""
    log.info("kept %d rows", maintenance.compact(shop, arguments.table))


def _remove_deleted(shop: Shop, arguments: argparse.Namespace) -> None:
    """Remove ids from a raw table that were deleted in the source."""
    log.info(
        "removed %d ids", maintenance.remove_deleted(shop, arguments.table).count()
    )


def _admit(shop: Shop, arguments: argparse.Namespace) -> None:
    """Validate a table's incoming rows and store the accepted and rejected rows."""
    admit(shop, arguments.table).groupBy("status").count().show()


def _stream(shop: Shop, arguments: argparse.Namespace) -> None:
    """Keep a table up to date by streaming files from the landing zone."""
    STREAMS[arguments.name](shop, Landing(shop.spark, arguments.landing)).start(
        arguments.every
    ).awaitTermination()


def _tables(shop: Shop, arguments: argparse.Namespace) -> None:
    """List the warehouse's tables with their row counts."""
    shop.warehouse.row_counts().show(truncate=False)


def _superseded(shop: Shop, arguments: argparse.Namespace) -> None:
    """List the folders that the tables no longer use, for a retention job to expire."""
    for folder in shop.warehouse.superseded_folders():
        print(folder)


def _sql(shop: Shop, arguments: argparse.Namespace) -> None:
    """Run SQL over views such as raw_users and mart_fact_purchases."""
    _write_or_show(
        shop.warehouse.sql(arguments.statement, **dict(arguments.set)), arguments.output
    )


def _query(shop: Shop, arguments: argparse.Namespace) -> None:
    """Run a report, an audit, a model or a trial run."""
    query = QUERIES[arguments.name]
    _write_or_show(
        query(
            shop.spark,
            shop,
            **_parse_query_parameters(query, dict(arguments.set), arguments.run_time),
        ),
        arguments.output,
    )


def _parse_query_parameters(
    query: Query, overrides: dict[str, str], run_time: datetime
) -> dict:
    _spark, _data, *optional_parameters = inspect.signature(query).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_parameters}
    if unknown_names := overrides.keys() - defaults.keys():
        raise ValueError(
            f"{query.__name__} takes {sorted(defaults)}, not {sorted(unknown_names)}"
        )
    parameters = {
        name: _PARAMETER_PARSERS.get(type(defaults[name]), str)(text)
        for name, text in overrides.items()
    }
    return (
        {"run_time": run_time, **parameters} if "run_time" in defaults else parameters
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_table_argument(parser: argparse.ArgumentParser, tables: Sequence) -> None:
    tables_by_name = {table.name: table for table in tables}

    def resolve_table(name: str):
        if name not in tables_by_name:
            raise argparse.ArgumentTypeError(f"there is no table {name!r}")
        return tables_by_name[name]

    parser.add_argument("table", type=resolve_table, metavar="|".join(tables_by_name))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ludomart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--warehouse",
            required=handler is not _query,
            help="the warehouse's root folder",
        )
        subparser.add_argument(
            "--source",
            help="a folder of exported tables; by default the database is read",
        )
        subparser.add_argument(
            "--run-time",
            type=parse_instant,
            default=datetime.now(UTC),
            help="ISO time; now by default",
        )
        return subparser

    create_parser = add_command("create", _create)
    create_parser.add_argument(
        "--adopt", metavar="EXPORT", help="an export with raw_<table>.parquet"
    )
    create_parser.add_argument(
        "--with-catalog",
        action="store_true",
        help="adopt its genres, developers and games too",
    )
    run_parser = add_command("run", _run)
    run_parser.add_argument("--step", choices=STEPS, default="all")
    run_parser.add_argument(
        "--since", help="ISO date or time; seven days before the run time by default"
    )
    add_command("publish", _publish)
    add_command("update", _update)
    add_command("roll-back", _roll_back).add_argument(
        "stamp", type=parse_instant, help="the run time of the run to undo"
    )
    _add_table_argument(add_command("compact", _compact), TABLES)
    _add_table_argument(add_command("remove-deleted", _remove_deleted), USERS_AND_FACTS)
    _add_table_argument(
        add_command("admit", _admit),
        [table for table in TABLES if table.name in FIELDS],
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="the folder into which files arrive"
    )
    stream_parser.add_argument(
        "--every",
        help="an interval like '5 minutes'; by default it stops once all files are read",
    )
    add_command("tables", _tables)
    add_command("superseded", _superseded)
    sql_parser = add_command("sql", _sql)
    query_parser = add_command("query", _query)
    sql_parser.add_argument("statement", help="with :name for each parameter")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of %(choices)s"
    )
    for subparser in (sql_parser, query_parser):
        subparser.add_argument(
            "--set", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; by default its first rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ludomart").setLevel(logging.INFO)
    spark = spark or build_session()
    source = (
        Export(spark, arguments.source) if arguments.source else source_database(spark)
    )
    warehouse = Warehouse(spark, arguments.warehouse) if arguments.warehouse else None
    with scratch_scope(spark):
        arguments.action(Shop(spark, source, warehouse), arguments)
