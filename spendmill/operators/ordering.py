"""Global row numbering and ranking without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.sources.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows by `order_by`, which should end in a unique column.

    Adds a zero-based `range_no` and `range_offset` to each row. Partitions are roughly equal in
    size, and each task sorts only one. Range boundaries are sampled, so the result is materialized
    to keep them stable for downstream use.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    offset = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    position_cols = {"range_no": F.spark_partition_id(), "range_offset": offset}
    return materialize(sorted_df.withColumns(position_cols), "ordered")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a one-based global row number, offsetting each partition by the rows that precede it."""
    partitioned = partition_by_range(df, order_by)
    row_counts = dict(partitioned.groupBy("range_no").count().collect())
    starts = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    range_start = F.expr(
        f"array({', '.join(f'{start}L' for start in starts)})[range_no]"
    )
    return partitioned.select(
        *df.columns, (range_start + F.col("range_offset")).alias(output_col)
    )


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows by `order_by`, descending, with a one-based `position`."""
    keyed = df.select(F.struct(*order_by).alias("rank"), F.struct("*").alias("row"))
    top_rows = keyed.orderBy(F.desc("rank")).limit(n)
    sorted_rows = F.sort_array(F.collect_list(F.struct("rank", "row")), asc=False)
    ranked = top_rows.agg(sorted_rows.alias("rows")).select(F.posexplode("rows.row"))
    return ranked.select((F.col("pos") + 1).alias("position"), "col.*")
