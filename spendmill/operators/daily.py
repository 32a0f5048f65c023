"""Build the daily cost aggregate used by dashboards."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from spendmill.functions.amounts import total
from spendmill.functions.times import charge_day, day_text
from spendmill.operators.joins import lookup, split_by_candidate_keys
from spendmill.settings import MAX_TEXT_LENGTH
from spendmill.tables import DAILY_COST

# Maps each aggregate column to the report column it sums.
DAILY_SUMS = {
    "daily_effectivecost": "effectivecost",
    "daily_billedcost": "billedcost",
    "daily_listcost": "listcost",
    "daily_usage": "usagequantity",
    "daily_attributedcost": "attributedcost",
}
RUN_COLUMNS = ["first_run", "last_run"]
DAILY_COLUMNS = [name for name in DAILY_COST.columns if name not in RUN_COLUMNS]

# The path is determined by compartmentid, so join it after aggregation to avoid shuffling it.
DAILY_KEYS = [
    name for name in DAILY_COLUMNS if name not in ("compartmentpath", *DAILY_SUMS)
]

_CHARGE_PERIODS = ["chargeperiodstart", "chargeperiodend"]


def group_by_daily_keys(cost_df: DataFrame) -> GroupedData:
    """Group charges by `DAILY_KEYS`. Multi-day charges are not prorated across days."""
    derived_cols = {
        "cost_day": charge_day("chargeperiodstart"),
        "cost_end_day": charge_day("chargeperiodend"),
        "tags": F.substring("tags", 1, MAX_TEXT_LENGTH),
    }
    return cost_df.withColumns(derived_cols).groupBy(*DAILY_KEYS)


def compute_daily_sums(cost_df: DataFrame) -> DataFrame:
    """Compute the `DAILY_SUMS` aggregates for each daily group."""
    sums = (total(source_col).alias(name) for name, source_col in DAILY_SUMS.items())
    return group_by_daily_keys(cost_df).agg(*sums)


def daily_cost(cost_df: DataFrame, paths: DataFrame) -> DataFrame:
    """Return daily sums with their compartment path, which is null for IDs missing from `paths`."""
    joined_df = lookup(
        compute_daily_sums(cost_df), paths, "compartmentid", skewed_like=cost_df
    )
    return joined_df.select(*DAILY_COLUMNS)


def merge_daily_sums(
    existing_df: DataFrame, new_df: DataFrame, paths: DataFrame
) -> DataFrame:
    """Upsert daily sums, adding to existing totals, and refresh the compartment paths."""
    candidate_df, unchanged_df = split_by_candidate_keys(
        existing_df.drop("compartmentpath"), new_df, DAILY_KEYS
    )
    groups = candidate_df.unionByName(new_df).groupBy(*DAILY_KEYS)
    merged_df = groups.agg(
        *(total(name).alias(name) for name in DAILY_SUMS),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    )
    return lookup(
        merged_df.unionByName(unchanged_df),
        paths,
        "compartmentid",
        skewed_like=existing_df,
    )


def filter_stale_paths(existing_df: DataFrame, paths: DataFrame) -> DataFrame:
    """Return rows whose stored compartment path differs from the current one."""
    renamed_df = existing_df.withColumnRenamed("compartmentpath", "stored_path")
    joined_df = lookup(renamed_df, paths, "compartmentid")
    return joined_df.filter(~F.col("stored_path").eqNullSafe(F.col("compartmentpath")))


def count_invalid_charge_days(cost_df: DataFrame) -> DataFrame:
    """Count rows with non-null but unparseable dates, by charge period column and `day_text`."""
    violations = [
        F.when(
            F.col(period).isNotNull() & charge_day(period).isNull(),
            F.struct(
                F.lit(period).alias("column_name"), day_text(period).alias("day_text")
            ),
        )
        for period in _CHARGE_PERIODS
    ]
    return (
        cost_df.select(F.inline(F.array(*violations)))
        .filter(F.col("column_name").isNotNull())
        .groupBy("column_name", "day_text")
        .agg(F.count("*").alias("bad_rows"))
    )
