"""Distributed prefix sums over groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmill.operators.ordering import partition_by_range


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the exclusive prefix sum of `value` within each group.

    Rows are range-partitioned into evenly sized ranges. Each range of a group is summed
    independently, seeded by an extra offset row holding the total of the group's preceding ranges.
    """
    ranged = partition_by_range(df, [*keys, *order_by]).withColumn(
        "_value", value.cast("long")
    )
    range_keys = [*keys, "range_no"]
    range_totals = ranged.groupBy(*range_keys).agg(F.sum("_value").alias("_value"))
    offset_rows = range_totals.withColumn(
        "_value", _sum_preceding_rows(keys, "range_no")
    )
    seeded = ranged.unionByName(offset_rows, allowMissingColumns=True)
    summed = seeded.withColumn(
        name, _sum_preceding_rows(range_keys, F.asc_nulls_first("range_offset"))
    )
    return summed.filter("range_offset IS NOT NULL").select(*df.columns, name)


def _sum_preceding_rows(keys: Sequence[str], order_by: Column | str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("_value").over(window), F.lit(0))
