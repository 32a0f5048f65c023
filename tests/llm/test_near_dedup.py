from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmill.llm import near_dedup
from spendmill.llm.alignment import meets_alignment_threshold, banded_lcs_length
from spendmill.llm.components import merge_components, empty_components
from spendmill.llm.near_dedup import find_near_duplicates
from spendmill.llm.order_minhash import OrderMinHash
from spendmill.llm.queries import near_duplicate_classes
from tests.llm.corpora import documents, random_text, words_of
from tests.support import assert_same_rows, collect_sorted

SEQUENCES = st.lists(st.integers(0, 4), min_size=1, max_size=25)


def lcs_length(left: list[int], right: list[int]) -> int:
    """Compute the longest common subsequence length from the full DP table, row by row."""
    row = np.zeros(len(right) + 1, int)
    right_array = np.array(right)
    for item in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_array == item))
        )
    return row[-1]


def hash_shingles(text: str | None) -> list[int]:
    words = [word.lower() for word in words_of(text)]
    return [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingles = [hash_shingles(row[1]) for row in rows]
    shingle_sets, clusters = list(map(set, shingles)), [{k} for k in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        min_lcs = 4 * max(len(shingles[i]), len(shingles[j])) / 5
        if j in clusters[i] or min(len(shingles[i]), len(shingles[j])) < min_lcs:
            continue
        if len(shingles[i]) - len(shingle_sets[i] - shingle_sets[j]) < min_lcs:
            continue
        left, right = shingles[i], shingles[j]
        if left == right or lcs_length(left, right) >= min_lcs:
            merged = clusters[i] | clusters[j]
            clusters = [
                merged if k in merged else cluster for k, cluster in enumerate(clusters)
            ]
    min_ids = [
        min({rows[k][0] for k in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], min_id, len(cluster), row[0] == min_id)
        for row, min_id, cluster in zip(rows, min_ids, clusters)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), Random(seed)
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{i}"] * rng.randint(0, 1)
    return " ".join(words)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(SEQUENCES, SEQUENCES, st.integers(1, 6), st.sampled_from([0.25, 0.5, 0.75, 1.0]))
def test_banded_lcs_matches_full_lcs(left, right, tile_size, threshold):
    expected = lcs_length(left, right)
    max_length = max(len(left), len(right))
    assert banded_lcs_length(left, right, max_length - expected, tile_size) == expected
    assert banded_lcs_length(left, right, 0, tile_size) <= expected
    assert meets_alignment_threshold(np.array(left), np.array(right), threshold) == (
        expected >= threshold * max_length
    )


def test_long_sequences_align_across_a_moved_block():
    items = np.arange(50_000)
    assert meets_alignment_threshold(items, np.roll(items, 10_000), 0.8)
    assert not meets_alignment_threshold(items, np.roll(items, 10_001), 0.8)


def test_sketches_depend_on_order_and_repetition_but_not_case_or_batch():
    parts = [random_text(seed, 200) for seed in range(8)]
    text = "".join(parts)
    texts = [text, text.upper().replace(" ", "\n"), "".join(parts[::-1]), text * 3]
    minhash = OrderMinHash(sketches=200)
    baseline, *variants = np.array(
        minhash.sketch(pa.array(texts)).field("buckets").to_pylist()
    )

    uppercased, reordered, repeated = (
        (baseline == variant).mean() for variant in variants
    )
    assert uppercased == 1 and reordered < 0.1 and repeated < 0.1
    assert minhash.sketch(pa.array([text]))[0]["buckets"].as_py() == baseline.tolist()


def test_connected_components_span_long_chains_and_merge_incrementally(spark):
    nodes = Random(0).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        pa.table({"first": nodes[:-1], "second": nodes[1:]})
    )
    components_df = merge_components(
        empty_components(spark), edges_df.filter(f"first != {nodes[30]}")
    )
    assert len(set(collect_sorted(components_df, "root"))) == 2
    assert sorted(collect_sorted(merge_components(components_df, edges_df))) == [
        (n, 0) for n in range(1, 60)
    ]


def test_assigns_cluster_to_every_row(spark, rows):
    result_df = find_near_duplicates(documents(spark, rows)).drop("doc_key")
    assert_same_rows(collect_sorted(result_df), brute_force_clusters(rows))


def test_clusters_match_brute_force_with_skew_chains_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_FIRST_PIVOTS", 8)
    passage = random_text(1, 80)
    chain = [random_text(2, 300)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 8, step))
    texts = [
        *chain,
        *(apply_random_edits(random_text(3, 150), 2, seed) for seed in range(120)),
        *(apply_random_edits(random_text(4, 150), 5, seed) for seed in range(30)),
        *(random_text(100 + n, 2 * n) + passage for n in range(60)),
        *(
            random_text(5, 100) + random_text(6, 100),
            random_text(6, 100) + random_text(5, 100),
        ),
    ]
    rows = list(zip(Random(0).sample(range(1000), len(texts)), texts))

    result_df = find_near_duplicates(
        documents(spark, rows), minhash=OrderMinHash(sketches=64)
    )
    assert_same_rows(
        collect_sorted(result_df.drop("doc_key")), brute_force_clusters(rows)
    )


def test_alignment_count_is_linear_in_cluster_size(spark, monkeypatch, as_if_large):
    pair_counts = []
    original_links_among = near_dedup._links_among

    def spy_links_among(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return original_links_among(pairs, **kwargs)

    monkeypatch.setattr(near_dedup, "_links_among", spy_links_among)
    original = random_text(1, 200)
    passage = random_text(2, 60)
    near_duplicates = [(n, f"{original} copy{n}") for n in range(1000)]
    partial_overlaps = [(n, passage + random_text(n, 40)) for n in range(1000, 2000)]
    result_df = find_near_duplicates(
        documents(spark, near_duplicates + partial_overlaps)
    )

    assert sorted(collect_sorted(result_df.filter("kept"), "doc_id")) == [
        (0,),
        *zip(range(1000, 2000)),
    ]
    assert sum(pair_counts) < 2000


def test_query_matches_brute_force_clusters(spark, sample_folder, sample_rows):
    result_df = near_duplicate_classes(spark, sample_folder)
    assert_same_rows(collect_sorted(result_df), brute_force_clusters(sample_rows))
