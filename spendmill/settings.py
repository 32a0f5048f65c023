"""Limits, lookback windows and job names shared across the library."""

from dataclasses import dataclass
from datetime import UTC, datetime

# Load lookback windows, in days. Consecutive hourly windows overlap intentionally.
HOURLY_LOOKBACK_DAYS = 1
BACKFILL_DAYS = 90

# Maximum text lengths, in code points, and maximum rejected records per report.
MAX_TEXT_LENGTH = 4000
MAX_TAGS_LENGTH = 32767
REJECT_LIMIT = 100_000

# The recurring jobs and their intended cron schedules (UTC).
LOAD_JOB = "load_costs_hourly"
COMPARTMENT_JOB = "refresh_compartments"
DAILY_COST_JOB = "refresh_daily_cost"
SCHEDULE = {
    LOAD_JOB: "0 * * * *",
    COMPARTMENT_JOB: "0 * * * *",
    DAILY_COST_JOB: "30 0 * * *",
}


@dataclass(frozen=True)
class Tenancy:
    """The account whose cost is tracked, identified by root compartment id and home region."""

    root_id: str
    region: str


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the convention used by all tables."""
    return datetime.now(UTC).replace(tzinfo=None)
