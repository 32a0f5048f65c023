"""Pipeline from raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output, and the input table directory. All
stages except the last preserve the input schema, including any extra columns. Null text is treated
as empty, ids may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from spendmill.llm.documents import filter_documents, read_table, resample_documents
from spendmill.llm.mixing import assign_round_robin_weights, mix_sources
from spendmill.llm.near_dedup import find_near_duplicates
from spendmill.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    held_out,
)
from spendmill.llm.queries import find_case_insensitive_duplicates, packed_pieces
from spendmill.sources.scratch import new_scratch_path, short_lived_scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter the documents with a quality classifier trained on them and the labels in `sf_dir`."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return filter_by_quality(docs, fit_quality_model(docs, labels))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return filter_documents(docs, find_case_insensitive_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate cluster."""
    return filter_documents(docs, find_near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their id."""
    return resample_documents(docs, mix_sources(docs, assign_round_robin_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including copies, into token id sequences with power-of-two lengths."""
    return packed_pieces(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging results as Parquet in shared storage.

    A stage's scratch tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (_, pack) = STAGES
    for name, stage in selection_stages:
        path = new_scratch_path(spark, name)
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.schema(docs.schema).parquet(path)
    return pack(spark, docs, sf_dir)
