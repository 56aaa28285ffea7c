"""Dates and names used by the named queries. Jobs and operators take them as arguments."""

from datetime import date, datetime, timezone

from mastwatch.jobs.dashboard import DEFAULT_START_TIME
from mastwatch.operators.filters import TimeRange

# The dashboard's time range ends "now", which is pinned here so that results are reproducible.
NOW = datetime(2024, 7, 15, tzinfo=timezone.utc)
DASHBOARD_RANGE = TimeRange(DEFAULT_START_TIME, NOW)

# Training cutoff: models are trained on earlier data, and later data is held out.
TRAINING_END = datetime(2024, 7, 1, tzinfo=timezone.utc)

STORE_NAME = "network_data"
SECOND_LOAD_START = datetime(2024, 6, 1, tzinfo=timezone.utc)
THIRD_LOAD_START = datetime(2024, 7, 1, tzinfo=timezone.utc)
BACKFILL_DAYS = (date(2024, 7, 18), date(2024, 7, 24))
SECOND_DOCUMENT_LOAD_START = datetime(2024, 3, 29, tzinfo=timezone.utc)
FORECAST_ISSUE_DATES = (date(2024, 7, 8), date(2024, 7, 15), date(2024, 7, 22))
