"""Helpers to read documents, build row keys, and apply filtering and resampling decisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.operators.joins import lookup
from spendmill.sources.scratch import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Build a composite key from the id and a text hash, since ids may be null or duplicated."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows flagged `kept` in `decisions`, deduplicated by `doc_key`."""
    return _replicate_rows(docs, decisions, F.max(F.col("kept").cast("int")))


def resample_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Emit as many rows per `doc_key` as its total `copies` in `decisions`, which may be zero."""
    return _replicate_rows(docs, decisions, F.sum("copies").cast("int"))


def _replicate_rows(docs: DataFrame, decisions: DataFrame, copies: Column) -> DataFrame:
    """Apply copy counts, joining only affected keys. Row structs avoid column name collisions."""
    per_key = decisions.groupBy("doc_key").agg(
        copies.alias("copies"), F.count("*").alias("rows")
    )
    changes = materialize(per_key.filter("copies != 1 OR rows > 1"), "changes")
    keyed = docs.select(doc_key(), F.struct("*").alias("row"))

    joined = lookup(keyed, changes, "doc_key", skewed_like=decisions)
    unique_docs = joined.filter("rows IS NULL OR rows = 1")
    with_copies = unique_docs.select(
        "row", F.coalesce("copies", F.lit(1)).alias("copies")
    )
    if not changes.filter("rows > 1").isEmpty():
        duplicate_groups = joined.filter("rows > 1").groupBy("doc_key", "copies")
        canonical_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        with_copies = with_copies.unionByName(
            duplicate_groups.agg(canonical_row).drop("doc_key")
        )
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")
