"""Run history and health reports for the recurring jobs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.times import moment, seconds_between
from spendmill.operators.ordering import get_top_n_rows, partition_by_range
from spendmill.settings import DAILY_COST_JOB, SCHEDULE
from spendmill.sources.parquet import single_row_df
from spendmill.sources.run_log import FAILED, RUNNING, SUCCEEDED, SUCCESS


def recent_refresh_runs(refresh_runs: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest `count` compartment refreshes by run id, regardless of status."""
    columns = [
        "run_id",
        "status",
        "rows_loaded",
        "run_start_ts",
        "run_end_ts",
        "error_message",
    ]
    return get_top_n_rows(refresh_runs.select(*columns), ["run_id"], count)


def job_run_history(job_runs: DataFrame, count: int = 30) -> DataFrame:
    """Return the latest `count` runs of the recurring jobs, ranking null log dates first."""
    runs = _filter_recurring_jobs(job_runs).select(
        "log_id",
        "log_date",
        "job_name",
        "status",
        "error_no",
        "run_seconds",
        "additional_info",
    )
    return get_top_n_rows(runs, [F.isnull("log_date"), "log_date", "log_id"], count)


def job_health(scheduled_jobs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Return each recurring job's schedule, latest run and last success time.

    A run with a null log date is treated as the oldest. Run columns are null if a job never ran.
    """
    sort_key = F.struct("log_date", "log_id")
    last_run = F.max_by(F.struct("status", "start_ts", "run_seconds"), sort_key)
    last_success = F.max(F.when(_is_successful(), F.col("log_date")))
    latest_runs = job_runs.groupBy("job_name").agg(
        last_run.alias("last"), last_success.alias("last_success")
    )
    jobs = _filter_recurring_jobs(scheduled_jobs).join(latest_runs, "job_name", "left")
    return jobs.select(
        "job_name",
        "enabled",
        "repeat_interval",
        F.col("last.status").alias("last_status"),
        F.col("last.start_ts").alias("last_start"),
        F.col("last.run_seconds").alias("last_run_seconds"),
        "last_success",
    )


def daily_cost_freshness(
    job_runs: DataFrame, ledger: DataFrame, refresh_runs: DataFrame
) -> DataFrame:
    """Return one row counting changes committed since the last successful snapshot refresh began.

    The snapshot is STALE if files were loaded or compartments refreshed since then, otherwise
    FRESH or NEVER_BUILT. The start time is the cutoff because the refresh read its input then.
    """
    snapshot_runs = job_runs.filter(
        (F.col("job_name") == DAILY_COST_JOB) & _is_successful()
    )
    last_refresh = snapshot_runs.agg(F.max("start_ts")).first()[0]

    def count_since_refresh(df: DataFrame, timestamp_col: str) -> Column:
        return (
            df.filter(F.col(timestamp_col) > moment(last_refresh))
            .agg(F.count("*"))
            .scalar()
        )

    successful_runs = refresh_runs.filter(F.col("status") == SUCCESS)
    change_count = F.col("files_since") + F.col("compartment_refreshes_since")
    staleness = F.when(F.isnull("last_refresh"), "NEVER_BUILT").when(
        change_count > 0, "STALE"
    )
    return (
        single_row_df(job_runs.sparkSession)
        .select(
            moment(last_refresh).alias("last_refresh"),
            count_since_refresh(ledger, "load_date").alias("files_since"),
            count_since_refresh(successful_runs, "run_end_ts").alias(
                "compartment_refreshes_since"
            ),
        )
        .withColumn("staleness", staleness.otherwise("FRESH"))
    )


def job_reliability(job_runs: DataFrame) -> DataFrame:
    """Summarize failures, failure streaks and gaps between successes for each recurring job.

    Any non-success status counts as a failure. Runs with a null log date can't be ordered and are
    excluded. The mean duration covers successful runs only.
    """
    runs = _with_prior_success_count(
        _filter_recurring_jobs(job_runs).filter(F.col("log_date").isNotNull())
    )
    succeeded = _is_successful()
    n_prior = F.col("successes_before")
    # Gaps and islands: group consecutive failures. A success ends one streak and starts the next.
    streak_ids = F.when(succeeded, F.array(n_prior, n_prior + 1)).otherwise(
        F.array(n_prior)
    )
    is_end = succeeded & (F.col("stretch") == n_prior)
    is_start = F.col("stretch") > n_prior
    streaks = (
        runs.withColumn("stretch", F.explode(streak_ids))
        .groupBy("job_name", "stretch")
        .agg(
            F.count_if(~succeeded).alias("bad_runs"),
            F.max(F.when(is_start, F.col("log_date"))).alias("opened"),
            F.max(F.when(is_end, F.col("log_date"))).alias("closed"),
            F.max(F.when(is_end, F.col("run_seconds"))).alias("run_seconds"),
        )
    )
    gap_seconds = seconds_between(F.col("opened"), F.col("closed"))
    return streaks.groupBy("job_name").agg(
        (F.sum("bad_runs") + F.count("closed")).alias("runs"),
        F.sum("bad_runs").alias("bad_runs"),
        F.max("bad_runs").alias("longest_bad_streak"),
        F.max(gap_seconds).cast("double").alias("longest_gap_seconds"),
        F.avg("run_seconds").alias("mean_run_seconds"),
    )


def unfinished_runs(runs: DataFrame, now: datetime) -> DataFrame:
    """Classify the runs that are still logged as RUNNING.

    A run is ABANDONED if a later run of the same job has ended, HUNG if it has exceeded the job's
    interval, and otherwise RUNNING. `recovered_at` is the end time of the next successful run.
    """
    status = F.col("status")
    partitioned = partition_by_range(
        runs.drop("error_message"), ["job_name", "run_id"]
    ).withColumns(
        {
            "ended": status.isin(SUCCESS, FAILED),
            "success": F.when(status == SUCCESS, F.struct("run_id", "run_end_ts")),
        }
    )

    def agg_following(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(F.desc_nulls_first(order_col))
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({name: expr.over(window) for name, expr in aggs.items()})

    # Append a row to each range summarizing all later ranges, so no task gets a job's full history.
    range_keys = ["job_name", "range_no"]
    aggs = {"ended": F.max("ended"), "success": F.min("success")}
    ranges = partitioned.groupBy(*range_keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    summaries = agg_following(ranges, ["job_name"], "range_no")
    enriched = agg_following(
        partitioned.unionByName(summaries, allowMissingColumns=True),
        range_keys,
        "range_offset",
    )

    elapsed = seconds_between(F.col("run_start_ts"), moment(now))
    interval = F.when(F.col("job_name") == DAILY_COST_JOB, 24 * 3600).otherwise(3600)
    state = (
        F.when(F.col("ended"), "ABANDONED")
        .when(elapsed > interval, "HUNG")
        .otherwise(RUNNING)
    )
    return enriched.filter(status == RUNNING).select(
        "job_name",
        "run_id",
        "run_start_ts",
        elapsed.cast("double").alias("open_seconds"),
        state.alias("state"),
        F.col("success.run_end_ts").alias("recovered_at"),
    )


def _with_prior_success_count(runs: DataFrame) -> DataFrame:
    """Add each run's prior success count, computed by range so no task gets a full job history."""
    runs = partition_by_range(
        runs.drop("additional_info"), ["job_name", "log_date", "log_id"]
    )
    job_window = Window.partitionBy("job_name").orderBy("range_no")
    range_counts = (
        runs.groupBy("job_name", "range_no")
        .agg(F.count_if(_is_successful()).alias("successes"))
        .withColumn(
            "earlier_ranges", F.sum("successes").over(job_window) - F.col("successes")
        )
    )
    range_window = Window.partitionBy("job_name", "range_no").orderBy("range_offset")
    prior_in_range = F.count_if(_is_successful()).over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return runs.join(range_counts, ["job_name", "range_no"]).withColumn(
        "successes_before", F.col("earlier_ranges") + prior_in_range
    )


def _filter_recurring_jobs(df: DataFrame) -> DataFrame:
    return df.filter(F.col("job_name").isin(*SCHEDULE))


def _is_successful() -> Column:
    return F.col("status").eqNullSafe(SUCCEEDED)
