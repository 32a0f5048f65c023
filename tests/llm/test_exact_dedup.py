from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spendmill.llm.documents import filter_documents
from spendmill.llm.exact_dedup import ascii_lower, find_exact_duplicates
from tests.llm.corpora import documents, edge_case_rows
from tests.support import assert_same_rows, collect_sorted


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    results = []
    for text, ids in ids_by_text.items():
        keep_id, digest = (
            min(set(ids) - {None}, default=None),
            sha256(text.encode()).hexdigest(),
        )
        results += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]
    return results


def test_keeps_smallest_id_per_duplicate_group(spark, rows):
    result_df = find_exact_duplicates(documents(spark, rows)).drop("doc_key")
    assert_same_rows(collect_sorted(result_df), reference_exact_dedup(rows))


@pytest.mark.parametrize("hash_bytes", [0, 1])
def test_hash_collisions_do_not_merge_distinct_texts(spark, hash_bytes, as_if_large):
    rows = [
        (100 + n, f"text {n % 200 if n % 3 else 0}") for n in range(600)
    ] + edge_case_rows()
    result_df = find_exact_duplicates(
        documents(spark, rows), hash_bytes=hash_bytes
    ).drop("doc_key")
    assert_same_rows(collect_sorted(result_df), reference_exact_dedup(rows))


def test_case_folding_applies_only_to_ascii(spark):
    docs_df = documents(spark, enumerate(["Café", "cAFé", "CAFÉ", "café "]))
    result_df = find_exact_duplicates(docs_df, ascii_lower, keep=F.max)
    assert collect_sorted(result_df, "doc_id", "keep_id") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_keeps_one_complete_row_per_distinct_text(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = filter_documents(docs_df, find_exact_duplicates(docs_df))

    assert deduped_df.columns == docs_df.columns and set(
        collect_sorted(deduped_df)
    ) <= set(collect_sorted(docs_df))
    texts = [text or "" for (text,) in collect_sorted(deduped_df, "text")]
    assert sorted(texts) == sorted({text or "" for _, text, _ in rows})
