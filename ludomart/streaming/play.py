"""Streams that join sessions to other sessions and to purchases.

Spark's session windows and stream-stream joins emit final rows only after the watermark passes, and
process all rows for a key in one task. These streams keep their state in month-partitioned tables
instead. Each micro-batch reads the time range its rows can affect and appends only the changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions.measures import zero_if_null
from ludomart.functions.times import DAY, MINUTE, add_micros, utc_month
from ludomart.operators.asof import Aggregation, with_following
from ludomart.operators.joins import lookup_join, union_all
from ludomart.operators.months import append_and_merge, months_spanned
from ludomart.operators.timelines import with_islands
from ludomart.schemas import (
    COUNT,
    TIMESTAMP,
    MONTH_COLUMN,
    USER_GAME_KEY,
    PURCHASES,
    SESSIONS,
    TEXT,
    schema_of,
)
from ludomart.scratch import materialize
from ludomart.shop import Shop
from ludomart.sources.stored import BatchId, StoredTable
from ludomart.streaming.runner import Feed, Landing, Stream

VISIT_GAP = 30 * MINUTE
FIRST_PLAY_HORIZON = DAY

# One row per visit and game, so that distinct games can still be counted after visits are merged.
# A row with a negative session count retracts a visit that has since been merged into another.
VISIT_GAMES = schema_of(
    user_id=TEXT,
    visit_start=TIMESTAMP,
    visit_end=TIMESTAMP,
    game_id=TEXT,
    sessions=COUNT,
)
# Purchase events (non-null id) and session start events (null id).
PLAY_EVENTS = schema_of(id=TEXT, user_id=TEXT, game_id=TEXT, at=TIMESTAMP, batch=COUNT)
FIRST_PLAYS = schema_of(
    id=TEXT,
    user_id=TEXT,
    game_id=TEXT,
    purchased_at=TIMESTAMP,
    session_count=COUNT,
    first_played_at=TIMESTAMP,
)


def _merge_visit_spans(spans: DataFrame) -> DataFrame:
    return (
        with_islands(spans, "user_id", "visit_start", "visit_end", VISIT_GAP)
        .groupBy("user_id", "island_start", "island_end", "game_id")
        .sum("sessions")
        .toDF(*VISIT_GAMES.names)
    )


def _apply_retractions(visits: DataFrame) -> DataFrame:
    """Sum session counts per visit and game, dropping fully retracted rows."""
    return (
        visits.groupBy(VISIT_GAMES.names[:-1])
        .agg(F.sum("sessions").alias("sessions"))
        .filter("sessions != 0")
    )


def _compute_time_bounds(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, margin_micros: int
) -> DataFrame:
    """Return each key's time range as ``first_at`` and ``last_at``, padded by the margin on both sides."""
    lower_bound = add_micros(F.min(start_col), -margin_micros)
    upper_bound = add_micros(F.max(end_col), margin_micros)
    return df.groupBy(*keys).agg(
        lower_bound.alias("first_at"), upper_bound.alias("last_at")
    )


def _filter_by_time_bounds(
    df: DataFrame,
    key_bounds: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    scan_bounds: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that overlap their key's time bounds.

    Filtering on the overall time range enables file skipping. That range comes from ``scan_bounds`` if provided.
    """
    scan_bounds = key_bounds if scan_bounds is None else scan_bounds
    bounds_micros = scan_bounds.agg(
        F.unix_micros(F.min("first_at")), F.unix_micros(F.max("last_at"))
    ).first()
    lower_bound, upper_bound = (
        F.timestamp_micros(F.lit(micros).cast("long")) for micros in bounds_micros
    )
    candidates = lookup_join(
        df.filter((F.col(end_col) >= lower_bound) & (F.col(start_col) <= upper_bound)),
        key_bounds,
        *keys,
        how="inner"
    )
    return candidates.filter(
        (F.col(end_col) >= F.col("first_at")) & (F.col(start_col) <= F.col("last_at"))
    ).select(df.columns)


def _find_mergeable_visits(visits: StoredTable, new_spans: DataFrame) -> DataFrame:
    """Return the stored visits that could be merged with the new spans."""
    user_bounds = _compute_time_bounds(
        new_spans, ["user_id"], "visit_start", "visit_end", VISIT_GAP
    )
    first_month = new_spans.agg(
        utc_month(add_micros(F.min("visit_start"), -VISIT_GAP))
    ).first()[0]
    recent_visits = visits.read(
        [month for month in visits.months() if first_month and month >= first_month]
    )
    return _apply_retractions(
        _filter_by_time_bounds(
            recent_visits, user_bounds, ["user_id"], "visit_start", "visit_end"
        )
    )


def play_visits(shop: Shop, landing: Landing) -> Stream:
    """Group each player's sessions into visits, which end after 30 minutes of inactivity.

    A late-arriving session can merge previously separate visits. Visits are partitioned by end time,
    so a batch can prune month partitions before that of its earliest session.
    """
    visits_table = shop.warehouse.table(
        "live", "visit_games", VISIT_GAMES, event_time="visit_end"
    )
    spans = landing.read(Feed(SESSIONS)).select(
        "user_id",
        F.col("started_at").alias("visit_start"),
        F.greatest("started_at", "ended_at").alias("visit_end"),
        "game_id",
        F.lit(1).alias("sessions"),
    )

    def process_batch(new_spans: DataFrame, batch_id: BatchId) -> None:
        existing_visits = materialize(_find_mergeable_visits(visits_table, new_spans))
        retractions = existing_visits.withColumn("sessions", -F.col("sessions"))
        append_and_merge(
            visits_table,
            _apply_retractions(
                _merge_visit_spans(existing_visits.unionByName(new_spans)).union(
                    retractions
                )
            ),
            batch_id,
            merge=_apply_retractions,
        )

    def read_visits() -> DataFrame:
        return (
            _apply_retractions(visits_table.read())
            .groupBy("user_id", "visit_start", "visit_end")
            .agg(
                F.sum("sessions").alias("session_count"),
                F.count("*").alias("game_count"),
            )
        )

    return Stream("play_visits", shop.warehouse, spans, process_batch, read_visits)


def first_plays(shop: Shop, landing: Landing) -> Stream:
    """Compute the buyer's session count and first play time for a game within a day of each purchase.

    Purchases and sessions may arrive in either order. Each batch appends matches for new purchases
    and for purchases followed by a new session. A purchase can only gain sessions, so its matches
    are deduplicated to the highest session count and earliest play time.
    """
    events_table = shop.warehouse.table(
        "live", "play_events", PLAY_EVENTS, event_time="at"
    )
    matches_table = shop.warehouse.table(
        "live", "first_plays", FIRST_PLAYS, event_time="purchased_at"
    )
    event_stream = union_all(
        [
            landing.read(Feed(PURCHASES)).select(
                "id", *USER_GAME_KEY, F.col("purchased_at").alias("at")
            ),
            landing.read(Feed(SESSIONS)).select(
                *USER_GAME_KEY, F.col("started_at").alias("at")
            ),
        ]
    )

    def deduplicate_matches(df: DataFrame) -> DataFrame:
        agg_exprs = F.max("session_count"), F.min("first_played_at")
        return (
            df.groupBy("id", *USER_GAME_KEY, "purchased_at")
            .agg(*agg_exprs)
            .toDF(*FIRST_PLAYS.names)
        )

    def process_batch(new_events: DataFrame, batch_id: BatchId) -> None:
        append_and_merge(
            events_table,
            new_events.withColumn("batch", F.lit(batch_id.label)),
            batch_id,
        )
        # A session can match a purchase up to a day earlier, whose other sessions can be up to a day later.
        key_bounds = _compute_time_bounds(
            new_events, USER_GAME_KEY, "at", "at", FIRST_PLAY_HORIZON
        )
        # File pruning needs only the timestamps, so avoid grouping the batch by user and game.
        event_times = new_events.select(
            "at", utc_month("at").alias(MONTH_COLUMN)
        ).dropna()
        scan_bounds = materialize(
            _compute_time_bounds(
                event_times, [MONTH_COLUMN], "at", "at", FIRST_PLAY_HORIZON
            )
        )
        candidate_events = materialize(
            _filter_by_time_bounds(
                events_table.read(months_spanned(scan_bounds, events_table)),
                key_bounds,
                USER_GAME_KEY,
                "at",
                "at",
                scan_bounds,
            )
        )
        matches = with_following(
            candidate_events,
            events=F.isnull("id"),
            keys=USER_GAME_KEY,
            horizon=FIRST_PLAY_HORIZON,
            sessions=Aggregation(F.sum, F.lit(1)),
            first_played_at=Aggregation(F.min, F.col("at")),
            last_batch=Aggregation(F.max, F.col("batch")),
        )
        changed_matches = matches.filter(
            F.greatest("batch", "last_batch") == batch_id.label
        )
        updates = changed_matches.withColumns(
            {"purchased_at": F.col("at"), "session_count": zero_if_null("sessions")}
        )
        append_and_merge(matches_table, updates, batch_id, merge=deduplicate_matches)

    return Stream(
        "first_plays",
        shop.warehouse,
        event_stream,
        process_batch,
        lambda: deduplicate_matches(matches_table.read()),
    )
