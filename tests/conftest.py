import pytest

from ludomart import Export, Shop, Warehouse, build_session
from ludomart.operators import joins, skew
from ludomart.scratch import scratch_scope
from tests.shops import SMALL_SHOP, generate_edge_case_tables
from tests.support import settings, write_export

SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # The tests run many tiny jobs, so JIT compilation accounts for much of their runtime.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession that allows two attempts per task, so tests can inject one failure."""
    session = build_session("local[*,2]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def few_rows_are_hot(monkeypatch):
    """Lower the hot-key threshold so the most frequent keys in small tables trigger skew handling."""
    monkeypatch.setattr(skew, "HOT_ROWS", 50)


@pytest.fixture
def as_if_large(spark, monkeypatch, few_rows_are_hot):
    """Force small tables through all large-table code paths, with broadcast joins disabled."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def shop_with(spark, warehouse, tmp_path_factory):
    """Return a factory that opens the small shop with table overrides. All shops in a test share one warehouse."""

    def open_small_shop(**table_overrides) -> Shop:
        export_dir = write_export(
            tmp_path_factory.mktemp("source"), **(SMALL_SHOP | table_overrides)
        )
        return Shop(spark, Export(spark, export_dir), warehouse)

    return open_small_shop
