"""Reports on scheduled job runs."""

from pyspark.sql import DataFrame, SparkSession

from spendmill.reports import runs
from spendmill.sources.locations import open_location
from spendmill.tables import JOB_RUNS, LOADED_FILES, REFRESH_RUNS, SCHEDULED_JOBS


def recent_refresh_runs(spark: SparkSession, path: str) -> DataFrame:
    """Return the 10 most recent compartment refresh runs."""
    return runs.recent_refresh_runs(open_location(spark, path).read(REFRESH_RUNS))


def job_run_history(spark: SparkSession, path: str) -> DataFrame:
    """Return the 30 most recent scheduled job runs."""
    return runs.job_run_history(open_location(spark, path).read(JOB_RUNS))


def job_health(spark: SparkSession, path: str) -> DataFrame:
    """Return each job's schedule and latest run status."""
    location = open_location(spark, path)
    return runs.job_health(location.read(SCHEDULED_JOBS), location.read(JOB_RUNS))


def job_reliability(spark: SparkSession, path: str) -> DataFrame:
    """Report the frequency and duration of failures for each scheduled job."""
    return runs.job_reliability(open_location(spark, path).read(JOB_RUNS))


def daily_cost_freshness(spark: SparkSession, path: str) -> DataFrame:
    """Check whether files or compartments have changed since the snapshot was built."""
    location = open_location(spark, path)
    return runs.daily_cost_freshness(
        *map(location.read, (JOB_RUNS, LOADED_FILES, REFRESH_RUNS))
    )


def unfinished_runs(spark: SparkSession, path: str) -> DataFrame:
    """Return open runs: still running, hung, or abandoned and superseded by a later run."""
    location = open_location(spark, path)
    return runs.unfinished_runs(location.runs(), location.now)
