"""Job run log: one JSON record is written when a run starts and another when it ends."""

from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.functions.times import seconds_between
from spendmill.settings import COMPARTMENT_JOB, MAX_TEXT_LENGTH, utc_now
from spendmill.sources.folders import Folder
from spendmill.sources.parquet import empty_df
from spendmill.tables import REFRESH_RUNS, TEXT, Table

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
RESET = "RESET"

# The equivalent of SUCCESS in scheduler logs.
SUCCEEDED = "SUCCEEDED"

RUNS = Table("runs", {"job_name": TEXT, **REFRESH_RUNS.columns}, key=("run_id",))

_RECORD_NAME_TEMPLATE = "{:012d}.%s.json"


@dataclass
class RunRecord:
    """A run log entry. `notes` passes a small amount of state to the job's next run."""

    run_id: int
    job_name: str
    run_start_ts: str
    run_end_ts: str | None = None
    status: str = RUNNING
    rows_loaded: int | None = None
    error_message: str | None = None
    notes: dict = field(default_factory=dict)


class RunLog:
    """Stores run records as `<run id>.<status>.json` files.

    Run IDs are contiguous, so jobs never need to list the log folder.
    """

    def __init__(self, spark: SparkSession, path: str, last_known_id: int = 0):
        self._spark = spark
        self._folder = Folder(spark.sparkContext, path)
        self._known_id = last_known_id

    def last_id(self) -> int:
        """Return the highest run ID assigned so far."""
        max_id = self._known_id = self._folder.last_number(
            _RECORD_NAME_TEMPLATE % RUNNING, self._known_id
        )
        return max_id

    def open(self, job_name: str) -> RunRecord:
        """Log a new run as RUNNING with the next available ID."""
        while True:
            record = RunRecord(self.last_id() + 1, job_name, utc_now().isoformat())
            with suppress(FileExistsError):
                self._folder.publish_json(
                    _record_name(record.run_id, RUNNING), asdict(record)
                )
                return record

    def close(
        self, record: RunRecord, status: str, error: Exception | None = None
    ) -> None:
        record.status = status
        record.run_end_ts = utc_now().isoformat()
        record.error_message = (
            None if error is None else _describe_error(error)[:MAX_TEXT_LENGTH]
        )
        self._folder.publish_json(_record_name(record.run_id, status), asdict(record))

    def is_open(self, run_id: int, started_after: datetime) -> bool:
        """Return whether the run is unfinished and started after the given time."""
        if any(
            self._folder.exists(_record_name(run_id, status))
            for status in (SUCCESS, FAILED)
        ):
            return False
        start_ts = self._folder.read_json(_record_name(run_id, RUNNING))["run_start_ts"]
        return datetime.fromisoformat(start_ts) > started_after

    def read(self) -> DataFrame:
        """Return the latest record for each run. A killed run remains RUNNING."""
        if not self._folder.exists():
            return empty_df(self._spark, RUNS)
        records = self._spark.read.schema(RUNS.ddl).json(self._folder.path)
        latest = F.max_by(F.struct(*RUNS.columns), F.col("status") != RUNNING)
        return records.groupBy("run_id").agg(latest.alias("run")).select("run.*")


def as_refresh_runs(runs: DataFrame) -> DataFrame:
    """Return the compartment refresh runs in the refresh log schema."""
    return runs.filter(F.col("job_name") == COMPARTMENT_JOB).select(
        *REFRESH_RUNS.columns
    )


def as_job_runs(runs: DataFrame) -> DataFrame:
    """Return the finished runs in the scheduler log schema."""
    succeeded = F.col("status") == SUCCESS
    run_seconds = seconds_between(F.col("run_start_ts"), F.col("run_end_ts"))
    return runs.filter(F.col("status").isin(SUCCESS, FAILED)).select(
        F.col("run_id").alias("log_id"),
        F.col("run_end_ts").alias("log_date"),
        "job_name",
        F.when(succeeded, SUCCEEDED).otherwise(FAILED).alias("status"),
        F.when(succeeded, 0).otherwise(1).alias("error_no"),
        F.col("run_start_ts").alias("start_ts"),
        run_seconds.cast("bigint").alias("run_seconds"),
        F.col("error_message").alias("additional_info"),
    )


def _record_name(run_id: int, status: str) -> str:
    return (_RECORD_NAME_TEMPLATE % status).format(run_id)


def _describe_error(error: Exception) -> str:
    """Describe the root cause, since a wrapped Java exception only reports which call failed."""
    cause = getattr(error, "java_exception", None)
    if cause is None:
        return f"{type(error).__name__}: {error}"
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString()
