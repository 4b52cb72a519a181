"""Registry of reports, audits, models and trial runs by name, with their reference SQL.

A query is a function that takes a SparkSession and the shop's ``data``; all other parameters have
defaults. Reference SQL is stored in the ``sql`` directory of the query's package. It runs on DuckDB
over exported tables and favors clarity over speed; the tests validate each query against it.
"""

import inspect
from collections.abc import Callable, Iterator
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from ludomart.audits import constraints, history, profile, reconciliation
from ludomart.models import churn, forecast, recommendations, reviews, segments
from ludomart.reports import activity, customers, estimates, games, ratings, sales
from ludomart.trials import inserts, loads, marts, streams, updates, upkeep

Query = Callable[..., DataFrame]

_MODULES = (
    *(sales, ratings, activity, customers, games, estimates),
    *(constraints, reconciliation, history, profile),
    *(recommendations, reviews, churn, segments, forecast),
    *(loads, marts, updates, upkeep, inserts, streams),
)


def _discover_queries(module: ModuleType) -> Iterator[Query]:
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public = function.__module__ == module.__name__ and not name.startswith("_")
        if is_public and list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "data",
        ]:
            yield function


QUERIES = {
    query.__name__: query for module in _MODULES for query in _discover_queries(module)
}


def statement_of(query: Query) -> str | None:
    """Return the reference SQL for the query with default parameters, or None if it has no SQL equivalent."""
    if not (package := inspect.getmodule(query).__package__):
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
