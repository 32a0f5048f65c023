from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendmill.llm.documents import resample_documents
from spendmill.llm.mixing import assign_round_robin_weights, mix_sources
from spendmill.llm.prefix_sums import with_prefix_sum
from spendmill.llm.queries import source_mix
from tests.llm.corpora import documents, words_of
from tests.support import assert_same_rows, collect_sorted


def compute_redistributed_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining = source_sizes.total() - sum(capped_targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 3 * source_sizes[source]
            ]
        ):
            return shares | capped_targets
        for source in over_cap:
            capped_targets[source] = 3.0 * source_sizes[source]
            del weights[source]


def assert_mix_matches_targets(
    mix: pa.Table, rows: list[tuple], tolerance: float | None = None
) -> None:
    doc_sizes = [(row[0], len(words_of(row[1])), row[2]) for row in rows]
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = compute_redistributed_targets(source_sizes)
    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, size, source in doc_sizes
    ]
    assert_same_rows(
        collect_sorted(mix, "doc_id", "size", "source_size", "target"), expected
    )

    for (source_size, target), group in mix.to_pandas().groupby(
        ["source_size", "target"]
    ):
        max_error = tolerance * target if tolerance else group["size"].max() / 2
        assert abs(group.taken.sum() - target) <= max_error
        assert (
            group.taken == group.copies * group["size"]
        ).all() and group.copies.max() <= 3
        assert set(group.copies - target // max(source_size, 1)) <= {0, 1}


def test_prefix_sums_span_partitions_for_skewed_key(spark, as_if_large):
    keys = [
        None if n % 10 == 0 else "cold" if n % 10 == 1 else "hot" for n in range(500)
    ]
    df = spark.createDataFrame(pa.table({"key": keys, "n": range(500)}))
    actual = dict(
        collect_sorted(
            with_prefix_sum(df, ["key"], ["n"], F.col("n"), "sum"), "n", "sum"
        )
    )
    for key in set(keys):
        values = [n for n in range(500) if keys[n] == key]
        assert [actual[n] for n in values] == list(accumulate(values[:-1], initial=0))


def test_mixes_and_resamples_edge_case_rows(spark, rows):
    docs_df = documents(spark, rows)
    mix_df = mix_sources(docs_df, assign_round_robin_weights(docs_df))
    assert_mix_matches_targets(mix_df.toArrow(), rows)

    resampled_df = resample_documents(docs_df, mix_df)
    expected = [
        (doc_id,)
        for doc_id, n in collect_sorted(mix_df, "doc_id", "copies")
        for _ in range(n)
    ]
    assert_same_rows(collect_sorted(resampled_df, "doc_id"), expected)
    assert resampled_df.columns == docs_df.columns


def test_sampling_rates_match_inclusion_probabilities(spark, as_if_large):
    rows = [
        (n, "w " * [1, 4, 16, 400][n % 4 if n < 200 else n % 3], "a")
        for n in range(12_000)
    ]
    docs_df = documents(spark, [*rows, (-1, "not wanted", "b")])
    weights_df = spark.createDataFrame(pa.table({"source": ["a"], "weight": [1]}))
    mix = mix_sources(docs_df, weights_df, budget=0.5).drop("doc_key").toPandas()

    by_size = mix[mix.doc_id >= 0].groupby("size")[["inclusion", "copies"]].mean()
    min_prob = by_size.inclusion[1]
    assert by_size.inclusion.tolist() == pytest.approx(
        [min_prob, 2 * min_prob, 4 * min_prob, 1]
    )
    assert by_size.copies.tolist() == pytest.approx(
        by_size.inclusion.tolist(), abs=0.02
    )
    assert (mix.inclusion * mix["size"]).sum() == pytest.approx(mix.target.max())
    assert abs(mix.taken.sum() - mix["size"].sum() / 2) <= 8
    assert mix[mix.doc_id < 0].copies.tolist() == [0]


def test_query_meets_targets_regardless_of_partitioning(
    spark, sample_folder, sample_rows
):
    mix = source_mix(spark, sample_folder).toArrow()
    assert_mix_matches_targets(mix, sample_rows, tolerance=0.1)

    docs_df = documents(spark, reversed(sample_rows))
    rerun_df = mix_sources(docs_df, assign_round_robin_weights(docs_df))
    assert collect_sorted(rerun_df, "doc_id", "copies") == collect_sorted(
        mix, "doc_id", "copies"
    )
