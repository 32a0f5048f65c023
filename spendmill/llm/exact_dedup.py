"""Exact deduplication in Spark SQL functions: group by a 128-bit hash, then verify byte equality."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.llm.documents import doc_key, text_or_empty
from spendmill.operators.joins import lookup
from spendmill.sources.scratch import materialize


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] | None = None,
    keep: Callable[[str], Column] = F.min,
    hash_bytes: int = 16,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `doc_key` per input row.

    Texts are duplicates if they are byte-identical after `normalize`. The `keep` aggregate selects
    the id to retain in each group (the smallest by default). Empty and null texts form one group.
    Duplicate rows are all counted and get the same result. A row with a null id is kept only if
    every id in its group is null. Long texts are compared in full, other columns are ignored, and
    empty input produces empty output.

    The content hash is the first `hash_bytes` bytes of the SHA-256. Only texts with the same hash
    are compared, using map-side partial aggregation, so even a heavily duplicated text is shuffled
    once per task. Hash collisions add runtime but never cause a document to be dropped.
    """
    content = normalize(F.col("text")) if normalize else F.col("text")
    texts = docs.select(doc_key(), text_or_empty())
    digests = texts.select("doc_key", F.unhex(F.sha2(content, 256)).alias("digest"))
    hashed = materialize(digests, "digests")
    hashed = hashed.withColumn("hash", F.substring("digest", 1, hash_bytes))

    def fetch_texts(hashes: DataFrame) -> DataFrame:
        candidates = materialize(
            lookup(hashed, hashes, "hash", "left_semi").distinct(), "suspects"
        )
        candidate_texts = lookup(
            texts, candidates, "doc_key", "inner", skewed_like=hashed
        )
        return candidate_texts.withColumn("text", content)

    def group_by_text(candidate_texts: DataFrame) -> DataFrame:
        agg_exprs = keep("doc_key.doc_id").alias("keep_id"), F.count("*").alias(
            "group_size"
        )
        return candidate_texts.groupBy("hash", "text").agg(*agg_exprs)

    groups = materialize(
        group_by_text(fetch_texts(_find_duplicate_hashes(hashed))).drop("text"),
        "groups",
    )
    collisions = _find_duplicate_hashes(groups)
    if collisions.isEmpty():
        return _build_dedup_results(lookup(hashed, groups, "hash"))

    # Resolve hash collisions by joining the affected rows to their groups on the full text.
    rows, groups = (
        lookup(df, collisions, "hash", "left_anti") for df in (hashed, groups)
    )
    colliding_texts = materialize(fetch_texts(collisions), "collided")
    resolved = lookup(
        colliding_texts,
        materialize(group_by_text(colliding_texts).drop("hash"), "groups"),
        "text",
    )
    return _build_dedup_results(lookup(rows, groups, "hash")).unionByName(
        _build_dedup_results(resolved)
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("hash").count().filter("count > 1").select("hash"), "hashes"
    )


def _build_dedup_results(df: DataFrame) -> DataFrame:
    """Build the output columns, treating unmatched rows as singleton groups."""
    doc_id = F.col("doc_key.doc_id")
    keep_id = F.when(F.col("group_size").isNull(), doc_id).otherwise(F.col("keep_id"))
    return df.select(
        doc_id.alias("doc_id"),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "doc_key",
    )
