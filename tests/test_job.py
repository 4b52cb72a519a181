"""Tests for the load job against a shop with hand-computed expected results."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from ludomart.plans.load import Run, load_table
from ludomart.reports.sales import revenue_by_month_genre
from ludomart.schemas import (
    PURCHASES,
    SALES_MART,
    USERS,
)
from ludomart.trials.loads import resume_stopped_run
from tests.shops import RUN_TIME
from tests.support import at, to_sorted_tuples, work_done, write_export

HISTORY_START = "2024-01-01"


def row_counts(warehouse) -> dict[str, int]:
    return {
        f"{layer}.{name}": count
        for layer, name, count in to_sorted_tuples(warehouse.row_counts())
    }


@pytest.mark.parametrize(
    "since", [None, "", "2024-03-05T03:00", "2024-03-05T08:30+05:30"]
)
def test_load_window_has_seven_day_lookback_and_no_upper_bound(shop_with, since):
    shop = shop_with()
    assert load_table(shop, PURCHASES, Run.at(RUN_TIME, since)) == 2
    assert to_sorted_tuples(shop.history(PURCHASES).select("id")) == [("p3",), ("p4",)]


def test_empty_window_truncates_staging_and_leaves_raw_unchanged(shop_with, warehouse):
    shop = shop_with()
    load_table(shop, PURCHASES, Run.at(RUN_TIME))
    folders_before = warehouse.raw(PURCHASES).folders()

    assert load_table(shop, PURCHASES, Run.at("2030-01-01")) == 0
    assert warehouse.staging(PURCHASES).read().isEmpty()
    assert warehouse.raw(PURCHASES).folders() == folders_before


def test_resumed_run_summarizes_malformed_rows_without_reshuffling_history(
    spark, tmp_path
):
    def make_purchase(
        purchase_id: str | None, purchased_at: str | None, price: str | None = "1.00"
    ) -> tuple:
        return purchase_id, None, "g1", price, 0, "USD", purchased_at

    # Synthetic rows, some intentionally malformed.
    history = [make_purchase(f"p{i}", "2024-01-05") for i in range(1000)]
    history += [make_purchase(None, "2024-02-05", None)] * 2 + [
        make_purchase("timeless", None)
    ]
    raw = [(*row, "2024-03-01") for row in history] + [
        (*make_purchase("outranked", "2024-04-05"), "2024-04-06")
    ]
    source = [make_purchase("p0", "2024-03-11", "5.00")] * 2 + [
        make_purchase("outranked", "2024-03-11")
    ]
    summary_df = resume_stopped_run(
        spark, write_export(tmp_path, purchases=source, raw_purchases=raw), RUN_TIME
    )

    with work_done(spark) as metrics:
        assert {
            month: values for _, month, *values in to_sorted_tuples(summary_df)
        } == {
            "2024-01": [999, 0, 999],
            "2024-02": [1, 0, 0],
            "2024-03": [1, 1, 5],
            "2024-04": [1, 0, 1],
            None: [1, 0, 1],
        }
    assert 0 < metrics["rows_shuffled"] < 50


def test_new_warehouse_has_thirteen_empty_tables(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.row_counts()
    warehouse.create()
    assert list(row_counts(warehouse).values()) == [0] * 13
    assert warehouse.mart(SALES_MART).read().schema == SALES_MART.schema


def test_sandbox_is_seeded_from_raw_without_modifying_it(shop_with):
    shop = shop_with()
    load_table(shop, USERS, Run.at(RUN_TIME))
    sandbox = shop.sandbox(USERS)
    load_table(sandbox, USERS, Run.at(RUN_TIME + timedelta(days=1)))
    assert (sandbox.history(USERS).count(), shop.history(USERS).count()) == (4, 2)
