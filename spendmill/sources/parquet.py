"""Parquet readers with an explicit schema. Columns missing from older files are read as null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from spendmill.tables import Table

Reader = DataFrameReader | DataStreamReader

# By default, a file stream skips files more than a week older than the newest one it has seen.
STREAM_OPTIONS = {"maxFileAge": "36500d", "maxFilesPerTrigger": "10000"}


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer knows is empty."""
    return single_row_df(spark).selectExpr(*_typed_null_exprs(table)).filter("false")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    columns = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return df.selectExpr(*columns)


def scan(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read the given Parquet files or folders using the table's schema."""
    if not paths:
        return empty_df(spark, table)
    return spark.read.schema(table.ddl).parquet(*paths)


def create_view(
    spark: SparkSession, view_name: str, table: Table, root: str, folders: Sequence[str]
) -> None:
    """Create or atomically update a catalog view over the given folders under `root`."""
    if folders:
        query = f"SELECT {', '.join(table.columns)} FROM parquet.`{root}/{{{','.join(folders)}}}`"
        query += " WITH (recursiveFileLookup = 'true')"
    else:
        query = f"SELECT {', '.join(_typed_null_exprs(table))} WHERE false"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view_name} AS {query}")
    spark.sql(f"ALTER VIEW {view_name} AS {query}")


def scan_stream(
    spark: SparkSession, table: Table, path: str, **options: str
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a folder, as a streaming DataFrame."""
    # File streams only accept folders and globs, so wrap the name in a glob to allow a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(table.ddl).options(**STREAM_OPTIONS | options)
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def _typed_null_exprs(table: Table) -> list[str]:
    return [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()]
