"""Per-host quality filtering: the higher a host's failure rate, the stricter the rules applied.

Raw rates are unreliable for small samples (3 failures out of 3, versus 3,000 out of 4,000), so each
host's rate is shrunk towards a beta prior fitted to the rates of all hosts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.llm.documents import doc_id
from spendmill.llm.words import WORD_PATTERN, EncodedWords, lengths_to_segment_ids
from spendmill.llm.workers import apply_text_udf
from spendmill.operators.joins import lookup
from spendmill.sources.scratch import materialize

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]

# Each rule is a SQL predicate that is true when a document fails. Base rules always drop the
# document; the others do so only on untrusted hosts.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
RULES = BASE_RULES | {
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}

TRUSTED = "TRUSTED"
WATCHED = "WATCHED"
BLOCKED = "BLOCKED"

_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Bounds on the prior's effective sample size, in documents. The upper bound lets a large host's
# own data outweigh the prior even when all hosts have similar rates.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class BetaPrior:
    """Beta(mean * strength, (1 - mean) * strength), with effective sample size `strength`."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.strength) / (documents + self.strength)


def evaluate_host_rules(
    docs: DataFrame, host: Column, watch_above: float = 0.1, block_above: float = 0.5
) -> DataFrame:
    """Return the `METRIC_COLUMNS`, host verdict and `kept` flag for each input row.

    Hosts are classified by their smoothed `host_failure_rate`: TRUSTED drops only `base_failed`
    documents, WATCHED drops documents that fail any rule, and BLOCKED drops all documents.

    Null and empty texts fail as too short, and long texts are measured in full. Documents with a
    null host have a null rate and are WATCHED. Duplicate rows are all counted, ids are passed
    through, other columns are ignored, and empty input produces empty output.
    """
    return_type = f"struct<{', '.join(f'{name}: long' for name in METRIC_COLUMNS)}>"
    metrics = apply_text_udf(docs.sparkSession, measure_texts, return_type).alias(
        "measures"
    )
    rows = docs.select(doc_id(), host.cast("string").alias("host"), metrics)
    doc_metrics = materialize(rows.select("doc_id", "host", "measures.*"), "measures")

    host_rates = compute_host_failure_rates(doc_metrics).select(
        "host", "host_failure_rate"
    )
    rate = F.col("host_failure_rate")
    base_failed = _fails_any_rule(BASE_RULES)
    verdict = F.when(rate > block_above, BLOCKED).when(rate <= watch_above, TRUSTED)
    is_kept = F.when(rate > block_above, False).when(rate <= watch_above, ~base_failed)
    return lookup(doc_metrics, host_rates, "host").select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        is_kept.otherwise(~_fails_any_rule(RULES)).alias("kept"),
        "host",
        rate,
        verdict.otherwise(WATCHED).alias("host_verdict"),
    )


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a `www.` or `m.` prefix, or null if it has none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.|\.$", ""
    )


def compute_host_failure_rates(doc_metrics: DataFrame) -> DataFrame:
    """Compute each host's document count, total and per-rule failures, and smoothed rate."""
    docs_with_host = doc_metrics.filter("host IS NOT NULL")
    counts = docs_with_host.groupBy("host").agg(
        F.count("*").alias("documents"),
        F.count_if(_fails_any_rule(RULES)).alias("failures"),
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in RULES.items()
        ),
    )
    host_counts = materialize(counts, "hosts")
    # Round so that floating-point summation order in the prior fit can't affect the result.
    rate = F.round(
        fit_prior(host_counts).shrink(F.col("failures"), F.col("documents")), 9
    )
    return host_counts.withColumn("host_failure_rate", rate)


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit the prior by the method of moments, weighting hosts equally so no large host dominates.

    The variance of the rates is `mean * (1 - mean) * (noise + (1 - noise) / (strength + 1))`, where
    `noise` is the average of 1 / documents and accounts for sampling variance.
    """
    rate = F.col("failures") / F.col("documents")
    moments = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    )
    mean, variance, noise = moments.fillna(0.0).first()
    excess_variance = variance - mean * (1 - mean) * noise
    if excess_variance <= 0:
        return BetaPrior(mean, _STRONGEST_PRIOR)
    strength = mean * (1 - mean) * (1 - noise) / excess_variance - 1
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute `METRIC_COLUMNS`. Lines without words are ignored, and lengths are in code points."""
    words = EncodedWords.split(texts)
    lines = EncodedWords.of_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(lines.vocabulary, WORD_PATTERN)
    line_has_word = has_word.to_numpy(zero_copy_only=False)[lines.codes]
    is_duplicate_line = np.ones(len(lines.codes), bool)
    is_duplicate_line[np.unique(_codes_by_text(lines), return_index=True)[1]] = False
    symbol_counts = pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
    columns = [
        words.counts,
        words.total(pc.utf8_length(words.vocabulary).to_numpy()[words.codes]),
        words.total(symbol_counts.to_numpy()[words.codes]),
        lines.total(line_has_word & is_duplicate_line),
        words.total(_repeated_trigram_mask(words)),
        lines.total(line_has_word),
    ]
    return pa.StructArray.from_arrays(columns, METRIC_COLUMNS)


def _repeated_trigram_mask(words: EncodedWords) -> np.ndarray:
    """Flag each word that is part of a trigram occurring at least twice in its text."""
    vocab_size = len(words.vocabulary)
    text_ids = lengths_to_segment_ids(words.counts)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigrams = _codes_by_text(words)[starts] * vocab_size + words.codes[starts + 1]
    # Densely re-encoding the bigrams keeps trigram codes within 64 bits, so no hash is needed.
    trigrams = (
        np.unique(bigrams, return_inverse=True)[1] * vocab_size
        + words.codes[starts + 2]
    )
    _, inverse, counts = np.unique(trigrams, return_inverse=True, return_counts=True)
    mask = np.zeros(len(text_ids), bool)
    mask[starts[counts[inverse] > 1, None] + np.arange(3)] = True
    return mask


def _codes_by_text(words: EncodedWords) -> np.ndarray:
    """Encode each word with a code that is unique to its (text, word) pair."""
    return lengths_to_segment_ids(words.counts) * len(words.vocabulary) + words.codes


def _fails_any_rule(rules: dict[str, str]) -> Column:
    return F.expr(" OR ".join(f"({condition})" for condition in rules.values()))
