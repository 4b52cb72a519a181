"""Defaults shared by jobs, trial runs and audits."""

from datetime import UTC, datetime, timedelta

# Lookback window for loading facts when no lower bound is specified.
LOOKBACK = timedelta(days=7)

# Default next run time for trials and audits. It is fixed to keep their results
# reproducible; the load job itself defaults to the current time.
NEXT_RUN = datetime(2026, 1, 5, 3, 0, tzinfo=UTC)
NEXT_SINCE = NEXT_RUN - LOOKBACK
