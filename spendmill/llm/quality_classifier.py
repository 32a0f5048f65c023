"""Document quality classifier that uses attention pooling over all passages of a document."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmill.llm.attention import AttentionModel, scale_counts
from spendmill.llm.documents import doc_id, text_or_empty
from spendmill.llm.passages import NUM_FEATURES, extract_passage_features
from spendmill.llm.workers import apply_text_udf
from spendmill.sources.scratch import materialize

MIN_QUALITY_SCORE = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 150_000,
    seed: int = 0,
) -> AttentionModel:
    """Train a classifier on text features only, using `labels` (`doc_id`, `quality` 0 or 1).

    The model is fitted on the driver, on whole labelled documents sampled by a hash of the id. The
    sample is capped at `max_documents` documents and `max_passages` passages in total, and each
    passage takes `NUM_FEATURES` bytes.

    Null and unmatched labels are ignored, and multiple labels for one id are averaged. Documents
    are deduplicated by id. With no negative examples (e.g. empty tables), the model scores every
    document as 1.
    """
    avg_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("label"))
    )
    sample_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    matched_labels = avg_labels.join(docs.select(doc_id()), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(*sample_order).limit(max_documents), "drawn"
    )

    texts = docs.select(doc_id(), text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    feature_bag = apply_text_udf(
        docs.sparkSession, _serialize_feature_bags, "binary"
    ).alias("bag")
    by_doc = texts.select("doc_id", "label", feature_bag).groupBy("doc_id", "label")
    bags = by_doc.agg(F.max("bag").alias("bag")).withColumn(
        "size", F.length("bag") / NUM_FEATURES
    )
    bags = materialize(bags.filter(F.col("size") <= max_passages), "bags")
    cumulative_size = F.sum("size").over(Window.orderBy(*sample_order)).alias("so_far")
    within_budget = bags.select("doc_id", cumulative_size).filter(
        F.col("so_far") <= max_passages
    )
    sample = bags.join(F.broadcast(within_budget), "doc_id").toArrow().sort_by("so_far")

    counts = np.frombuffer(b"".join(sample["bag"].to_pylist()), np.uint8).reshape(
        -1, NUM_FEATURES
    )
    bag_sizes = sample["size"].to_numpy().astype(np.int64)
    return AttentionModel.fit(counts, bag_sizes, sample["label"].to_numpy(), seed)


def quality_score(spark: SparkSession, model: AttentionModel) -> Column:
    """Return the probability that a row is high quality, based only on its full `text`.

    Null or empty text is scored as a single empty passage. Identical texts get identical scores.
    """
    return apply_text_udf(spark, partial(_score_texts, model=model), "double")


def filter_by_quality(
    docs: DataFrame, model: AttentionModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows scoring at least `min_score`, unchanged. Scoring is per row (no shuffle)."""
    return docs.filter(quality_score(docs.sparkSession, model) >= min_score)


def held_out() -> Column:
    """Return whether a row's id is in the 25% held-out test split. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _serialize_feature_bags(texts: pa.Array) -> pa.Array:
    counts, bag_sizes = extract_passage_features(texts)
    return pa.array(
        [bag.tobytes() for bag in np.split(counts, np.cumsum(bag_sizes)[:-1])],
        pa.binary(),
    )


def _score_texts(texts: pa.Array, model: AttentionModel) -> pa.Array:
    counts, bag_sizes = extract_passage_features(texts)
    # Floating-point error in matrix products varies with batch size; round to keep scores stable.
    return pa.array(model.forward(scale_counts(counts), bag_sizes).scores.round(9))
