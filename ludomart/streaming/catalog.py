"""Registry of streams by name. Each entry is a factory that takes the shop and the landing zone."""

from functools import partial

from ludomart.schemas import FACTS
from ludomart.streaming import loads, play, totals

STREAMS = {
    **{f"load_{table.name}": partial(loads.raw_load, table=table) for table in FACTS},
    "sessions_mart": loads.sessions_mart,
    "daily_revenue": totals.daily_revenue,
    "game_ratings": totals.game_ratings,
    "request_monitor": totals.request_monitor,
    "play_visits": play.play_visits,
    "first_plays": play.first_plays,
}
