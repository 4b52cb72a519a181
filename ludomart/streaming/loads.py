"""Streaming versions of the raw load and the session mart."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from ludomart.functions.cleaning import to_staging
from ludomart.functions.times import timestamp_literal
from ludomart.operators.months import append_and_merge
from ludomart.operators.ranks import top_n_per_group
from ludomart.operators.versions import latest
from ludomart.plans.marts import build_mart_rows, prepare_batch_dimensions
from ludomart.schemas import (
    COUNT,
    TIMESTAMP,
    LOADED_AT,
    SESSION_MART,
    SESSIONS,
    UPDATED_AT,
    Table,
    schema_of,
)
from ludomart.shop import Shop
from ludomart.sources.stored import BatchId
from ludomart.streaming.runner import Feed, Landing, Stream


def raw_load(
    shop: Shop, landing: Landing, table: Table, since: str | datetime | None = None
) -> Stream:
    """Append incoming fact rows to the raw layer exactly once, using the batch timestamp as the load time.

    Rows with an event time before ``since`` are filtered out.
    """
    raw_table = shop.warehouse.raw(table)
    df = to_staging(landing.read(Feed(table)), table).withColumn(
        LOADED_AT, F.current_timestamp()
    )
    if since:
        df = df.filter(F.col(table.event_time) >= timestamp_literal(since))
    return Stream(
        f"load_{table.name}",
        shop.warehouse,
        df,
        partial(append_and_merge, raw_table),
        raw_table.read,
        staged=False,
    )


def sessions_mart(shop: Shop, landing: Landing) -> Stream:
    """Upsert the latest version of each session into a mart, so open sessions are updated when they close.

    Each batch appends its latest versions to their month partitions without reading the mart. Rows are
    deduplicated by id on read, and superseded versions are dropped when a partition is compacted.
    """
    mart_fields = [
        field for field in SESSION_MART.schema if field.name not in ("id", UPDATED_AT)
    ]
    extra_fields = schema_of(is_open=BooleanType(), _loaded_at=TIMESTAMP, batch=COUNT)
    schema = StructType([SESSION_MART.schema["id"], *mart_fields, *extra_fields])
    mart_table = shop.warehouse.table(
        "live", SESSION_MART.name, schema, event_time=SESSION_MART.date
    )

    def get_latest_versions(stored_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            stored_df, ["id"], [F.desc(LOADED_AT), F.desc("batch")], 1
        ).drop("position")

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        sessions_df = latest(batch_df).withColumns(
            {"is_open": F.isnull("ended_at"), "batch": F.lit(batch_id.label)}
        )
        mart_df = build_mart_rows(
            shop,
            SESSION_MART,
            sessions_df,
            schema.names,
            prepare_batch_dimensions(shop, batch_df),
        )
        append_and_merge(mart_table, mart_df, batch_id, merge=get_latest_versions)

    def read_sessions() -> DataFrame:
        return get_latest_versions(mart_table.read()).drop(LOADED_AT, "batch")

    return Stream(
        "sessions_mart",
        shop.warehouse,
        landing.read(Feed(SESSIONS, raw=True)),
        upsert_batch,
        read_sessions,
    )
