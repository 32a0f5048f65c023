"""Explicit schemas for all tables. The library never uses schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass

TEXT = "string"
TIMESTAMP = "timestamp_ntz"
AMOUNT = "decimal(28,12)"
TOTAL = "decimal(38,12)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema.

    `key` lists the primary key columns, if any. A table with a `dated_by` column is partitioned by
    that column's month. Such a table is `wide` if its rows are several times larger in a shuffle
    than in Parquet; it is then grouped by month through staging files instead of a shuffle.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    wide: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


# Cost report columns, in file order. Fields are mapped to columns by position.
REPORT_COLUMNS = {
    "availabilityzone": TEXT,
    "billedcost": AMOUNT,
    "billingaccountid": TEXT,
    "billingaccountname": TEXT,
    "billingcurrency": TEXT,
    "billingperiodend": TIMESTAMP,
    "billingperiodstart": TIMESTAMP,
    "chargecategory": TEXT,
    "chargedescription": TEXT,
    "chargefrequency": TEXT,
    "chargeperiodend": TEXT,
    "chargeperiodstart": TEXT,
    "chargesubcategory": TEXT,
    "commitmentdiscountcategory": TEXT,
    "commitmentdiscountid": TEXT,
    "commitmentdiscountname": TEXT,
    "commitmentdiscounttype": TEXT,
    "effectivecost": AMOUNT,
    "invoiceissuer": TEXT,
    "listcost": AMOUNT,
    "listunitprice": AMOUNT,
    "pricingcategory": TEXT,
    "pricingquantity": AMOUNT,
    "pricingunit": TEXT,
    "provider": TEXT,
    "publisher": TEXT,
    "region": TEXT,
    "resourceid": TEXT,
    "resourcename": TEXT,
    "resourcetype": TEXT,
    "servicecategory": TEXT,
    "servicename": TEXT,
    "skuid": TEXT,
    "skupriceid": TEXT,
    "subaccountid": TEXT,
    "subaccountname": TEXT,
    "tags": TEXT,
    "usagequantity": AMOUNT,
    "usageunit": TEXT,
    "referencenumber": TEXT,
    "compartmentid": TEXT,
    "compartmentname": TEXT,
    "overageflag": TEXT,
    "unitpriceoverage": TEXT,
    "billedquantityoverage": TEXT,
    "costoverage": TEXT,
    "attributedusage": AMOUNT,
    "attributedcost": AMOUNT,
    "backreferencenumber": TEXT,
}

# Inputs.

REPORT_FILES = Table(
    "report_files",
    {"object_name": TEXT, "last_modified": TIMESTAMP, "content": "binary"},
)

COMPARTMENT_LISTINGS = Table(
    "compartment_listings",
    {
        "compartment_id": TEXT,
        "parent_id": TEXT,
        "name": TEXT,
        "description": TEXT,
        "time_created": TIMESTAMP,
        "lifecycle_state": TEXT,
        "inactive_status": "bigint",
        "is_accessible": "int",
        "listed_at": TIMESTAMP,
        "page": "bigint",
        "pos": "bigint",
    },
)

# Report load outputs.

COST_ROWS = Table(
    "cost_rows",
    {"object_name": TEXT, **REPORT_COLUMNS},
    dated_by="chargeperiodstart",
    wide=True,
)

LOADED_FILES = Table(
    "loaded_files",
    {
        "filename": TEXT,
        "load_date": TIMESTAMP,
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
    },
    key=("filename",),
)

LOAD_FAILURES = Table(
    "load_failures", {"filename": TEXT, "error_message": TEXT, "error_time": TIMESTAMP}
)

QUARANTINE = Table(
    "quarantine",
    {
        "object_name": TEXT,
        "record_no": "bigint",
        "column_name": TEXT,
        "field_length": "bigint",
        "file_rejects": "bigint",
        "over_limit": "boolean",
        "reason": TEXT,
        "record": TEXT,
    },
    key=("object_name", "record_no"),
)

# The compartment hierarchy. listed_at, page and pos identify the listing that last updated a row.

COMPARTMENTS = Table(
    "compartments",
    {
        "compartment_id": TEXT,
        "parent_id": TEXT,
        "tenancy_id": TEXT,
        "name": TEXT,
        "description": TEXT,
        "time_created": TIMESTAMP,
        "lifecycle_state": TEXT,
        "inactive_status": "bigint",
        "is_accessible": "int",
        "region_name": TEXT,
        "hierarchy_level": "int",
        "hierarchy_path": TEXT,
        "last_refresh_ts": TIMESTAMP,
        "times_deleted": "int",
        "listed_at": TIMESTAMP,
        "page": "bigint",
        "pos": "bigint",
    },
    key=("compartment_id",),
)

# The daily snapshot. first_run is the run that inserted a row; last_run last updated its totals.

DAILY_COST = Table(
    "daily_cost",
    {
        "cost_day": "date",
        "cost_end_day": "date",
        "servicename": TEXT,
        "servicecategory": TEXT,
        "region": TEXT,
        "availabilityzone": TEXT,
        "resourceid": TEXT,
        "resourcename": TEXT,
        "resourcetype": TEXT,
        "compartmentid": TEXT,
        "compartmentname": TEXT,
        "compartmentpath": TEXT,
        "subaccountid": TEXT,
        "subaccountname": TEXT,
        "chargecategory": TEXT,
        "chargesubcategory": TEXT,
        "billingcurrency": TEXT,
        "tags": TEXT,
        "daily_effectivecost": TOTAL,
        "daily_billedcost": TOTAL,
        "daily_listcost": TOTAL,
        "daily_usage": TOTAL,
        "daily_attributedcost": TOTAL,
        "first_run": "bigint",
        "last_run": "bigint",
    },
    dated_by="cost_day",
)

MERGED_FILES = Table(
    "merged_files", {"filename": TEXT, "run_id": "bigint"}, key=("filename",)
)

# Run history.

REFRESH_RUNS = Table(
    "refresh_runs",
    {
        "run_id": "bigint",
        "run_start_ts": TIMESTAMP,
        "run_end_ts": TIMESTAMP,
        "status": TEXT,
        "rows_loaded": "bigint",
        "error_message": TEXT,
    },
    key=("run_id",),
)

JOB_RUNS = Table(
    "job_runs",
    {
        "log_id": "bigint",
        "log_date": TIMESTAMP,
        "job_name": TEXT,
        "status": TEXT,
        "error_no": "int",
        "start_ts": TIMESTAMP,
        "run_seconds": "bigint",
        "additional_info": TEXT,
    },
    key=("log_id",),
)

SCHEDULED_JOBS = Table(
    "scheduled_jobs",
    {"job_name": TEXT, "enabled": "boolean", "repeat_interval": TEXT},
    key=("job_name",),
)

# Tables maintained by the streaming jobs.

LIVE_DAILY_COST = Table(
    "live_daily_cost",
    {
        "cost_day": "date",
        "servicename": TEXT,
        "compartmentpath": TEXT,
        "billingcurrency": TEXT,
        "charge_rows": "bigint",
        "effective_cost": TOTAL,
        "billed_cost": TOTAL,
    },
    key=("cost_day", "servicename", "compartmentpath", "billingcurrency"),
    dated_by="cost_day",
)

UNKNOWN_COMPARTMENTS = Table(
    "unknown_compartments",
    {
        "compartmentid": TEXT,
        "billingcurrency": TEXT,
        "reported_name": TEXT,
        "charge_rows": "bigint",
        "effective_cost": TOTAL,
        "first_day": "date",
        "last_day": "date",
    },
    key=("compartmentid", "billingcurrency"),
)

DISTINCT_CHARGES = Table("distinct_charges", REPORT_COLUMNS)

HOURLY_FILE_FAILURES = Table(
    "hourly_file_failures",
    {
        "hour_start": TIMESTAMP,
        "filename": TEXT,
        "attempts": "bigint",
        "last_error": TIMESTAMP,
    },
    key=("hour_start", "filename"),
    dated_by="hour_start",
)

HOURLY_FAILURES = Table(
    "hourly_failures",
    {
        "hour_start": TIMESTAMP,
        "attempts": "bigint",
        "files": "bigint",
        "last_error": TIMESTAMP,
    },
    key=("hour_start",),
    dated_by="hour_start",
)

# Tables that a warehouse can adopt from a legacy system, and all tables that it can store.

ADOPTABLE_TABLES = (
    COST_ROWS,
    LOADED_FILES,
    LOAD_FAILURES,
    COMPARTMENTS,
    REFRESH_RUNS,
    JOB_RUNS,
    SCHEDULED_JOBS,
)

STORED_TABLES = (
    *ADOPTABLE_TABLES,
    QUARANTINE,
    DAILY_COST,
    MERGED_FILES,
    LIVE_DAILY_COST,
    UNKNOWN_COMPARTMENTS,
    DISTINCT_CHARGES,
    HOURLY_FILE_FAILURES,
    HOURLY_FAILURES,
)
