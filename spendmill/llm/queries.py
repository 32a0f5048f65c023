"""Named query entry points. Each applies one operator to the full tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.llm.documents import doc_id, read_table
from spendmill.llm.exact_dedup import ascii_lower, find_exact_duplicates
from spendmill.llm.host_rules import evaluate_host_rules
from spendmill.llm.mixing import assign_round_robin_weights, mix_sources
from spendmill.llm.near_dedup import find_near_duplicates
from spendmill.llm.packing import build_power_of_two_sequences
from spendmill.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    held_out,
    quality_score,
)
from spendmill.llm.surrogates import replace_personal_data
from spendmill.llm.token_files import read_token_files, write_token_files
from spendmill.llm.tokenizing import TokenizerFile, resolve_tokenizer_path
from spendmill.llm.unigram_counts import UnigramVocabulary, count_tokens
from spendmill.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.spendmill.surrogateSecret"
_PREVIEW_KEY = "preview only: this key is public"


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as range-coded token files, read them back and checksum the token ids."""
    path = new_scratch_path(spark, "token-files")
    tokenizer = TokenizerFile.read(resolve_tokenizer_path(WORD_TOKENIZER))
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer, end_id=1)
    decoded = read_token_files(spark, path)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def power_of_two_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return packed_pieces(read_table(spark, folder, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return chunks of up to 4096 `ids` with checksums. Each fills a sequence, so offsets are 0."""
    tokenizer = TokenizerFile.read(resolve_tokenizer_path(WORD_TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return build_power_of_two_sequences(docs, tokenizer, end_id=2).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "ids",
    )


def host_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document quality metrics and apply the host rules, using `source` as the host."""
    evaluated = evaluate_host_rules(
        read_table(spark, folder, "documents"), F.col("source")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdict_cols = ["base_failed", "kept", "host", "host_failure_rate", "host_verdict"]
    return evaluated.select("doc_id", *metric_cols, *verdict_cols)


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    vocabulary = UnigramVocabulary.read(resolve_tokenizer_path(PIECE_VOCABULARY))
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    return find_case_insensitive_duplicates(
        read_table(spark, folder, "documents")
    ).drop("doc_key")


def find_case_insensitive_duplicates(docs: DataFrame) -> DataFrame:
    return find_exact_duplicates(docs, normalize=ascii_lower, keep=F.max)


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every text with its PII replaced by surrogates.

    Unless the session sets `SURROGATE_KEY_SETTING`, a public preview key is used and anyone can
    reverse the replacement.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, _PREVIEW_KEY)
    return replace_personal_data(read_table(spark, folder, "documents"), key.encode())


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return find_near_duplicates(read_table(spark, folder, "documents")).drop("doc_key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contribution to a mix with round-robin source weights of 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, assign_round_robin_weights(docs)).drop("doc_key")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained without the labels of the `held_out` split."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out())
    )
    score = quality_score(spark, model).alias("score")
    scored = docs.select(doc_id(), held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )
