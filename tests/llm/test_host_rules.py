import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendmill.llm.host_rules import (
    METRIC_COLUMNS,
    fit_prior,
    extract_host,
    evaluate_host_rules,
    measure_texts,
)
from tests.llm.corpora import documents, random_text, words_of
from tests.support import assert_same_rows, collect_sorted


def measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    metrics = (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
    )
    return *metrics, len(repeated_positions), len(lines)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.text("ab#é \n\r\x1c   ", max_size=40), max_size=4))
def test_text_metrics_match_reference(texts):
    actual = measure_texts(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values()) for row in actual] == list(map(measures, texts))


def test_computes_metrics_for_every_row(spark, rows):
    actual = collect_sorted(
        evaluate_host_rules(documents(spark, rows), F.col("source")),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert_same_rows(actual, [(doc_id, *measures(text)) for doc_id, text, _ in rows])


def test_blocking_or_trusting_host_requires_enough_documents(spark, as_if_large):
    good, short, borderline = (
        random_text(1, 60),
        "too short",
        random_text(1, 60).replace(" ", " #"),
    )
    counts_by_host = {f"usual{n}": (18, n % 4) for n in range(20)}
    counts_by_host |= {
        "spam": (10, 30),
        "unlucky": (1, 1),
        "fine": (99, 1),
        None: (1, 9),
    }
    texts = [
        (text, host)
        for host, (num_good, num_bad) in counts_by_host.items()
        for text in [good] * num_good + [short] * num_bad + [borderline]
    ]
    docs_df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(texts)])
    actual = collect_sorted(
        evaluate_host_rules(docs_df, F.col("source")), "doc_id", "host_verdict", "kept"
    )

    def get_host_result(host: str | None) -> tuple[set, set]:
        host_rows = [
            (texts[doc_id][0], *rest)
            for doc_id, *rest in actual
            if texts[doc_id][1] == host
        ]
        return {verdict for _, verdict, _ in host_rows}, {
            text for text, _, is_kept in host_rows if is_kept
        }

    assert len(actual) == len(texts)
    assert get_host_result("spam") == ({"BLOCKED"}, set())
    assert get_host_result("unlucky") == get_host_result(None) == ({"WATCHED"}, {good})
    assert get_host_result("fine") == ({"TRUSTED"}, {good, borderline})


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    hosts = pa.table(
        {
            "documents": doc_counts,
            "failures": rng.binomial(doc_counts, rng.beta(2, 8, 20_000)),
        }
    )
    prior = fit_prior(spark.createDataFrame(hosts))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.com:80/a?b",
        "http://m.a.example.org./",
        "no url",
        None,
    ]
    hosts_df = documents(spark, enumerate(urls)).select(
        "doc_id", extract_host(F.col("text"))
    )
    assert collect_sorted(hosts_df) == list(
        enumerate(["example.com", "a.example.org", None, None])
    )
