import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendmill.llm.attention import AttentionModel, scale_counts
from spendmill.llm.passages import NUM_FEATURES, extract_passage_features
from spendmill.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    quality_score,
)
from spendmill.llm.queries import quality_scores
from tests.llm.corpora import documents, random_text, words_of
from tests.support import collect_sorted

# One passage of synthetic spam.
SPAM = "WIN$$$ NOW!!! " * 32


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_text_with_spam(seed: int, num_passages: int, at: int) -> str:
    return (
        random_text(seed, 64 * at)
        + SPAM
        + random_text(-seed - 1, 64 * (num_passages - at - 1))
    )


def test_passage_features_cover_all_words_regardless_of_batch():
    texts = [
        "",
        random_text(1, 1),
        random_text(2, 64),
        random_text(2, 65),
        " ",
        random_text(3, 1000),
    ]
    features, passage_counts = extract_passage_features(pa.array(texts))

    assert passage_counts.tolist() == [1, 1, 1, 2, 1, 16]
    assert features.sum() == 5 * sum(len(words_of(text)) for text in texts)
    assert (
        np.vstack([extract_passage_features(pa.array([text]))[0] for text in texts])
        == features
    ).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = AttentionModel.random(rng)
    inputs = rng.random((9, NUM_FEATURES))
    passage_counts = np.array([1, 3, 5])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - model.forward(inputs, passage_counts).scores)
        ).mean()

    for weight, gradient in zip(
        model.weights, model.gradients(inputs, passage_counts, labels)
    ):
        step = rng.normal(0, 1e-7, weight.shape)
        baseline_loss = compute_loss()
        weight += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weight -= step


def test_attention_locates_spam_passage_using_only_document_labels():
    texts = [
        random_text(n, 512) if n % 2 else make_text_with_spam(n, 8, at=n // 2 % 8)
        for n in range(200)
    ]
    model = AttentionModel.fit(
        *extract_passage_features(pa.array(texts)), np.arange(200) % 2, seed=0
    )

    features, passage_counts = extract_passage_features(
        pa.array([make_text_with_spam(900, 30, at=29), random_text(901, 64 * 30)])
    )
    output = model.forward(scale_counts(features), passage_counts)
    assert output.scores[0] < 0.3 and output.scores[1] > 0.7
    assert output.attention[:30].argmax() == 29


def test_scores_every_row(spark, rows):
    docs_df = documents(spark, rows)
    labels = [(1, 1), (1, 0), (2, 0), (3, None), (6, 0), (8, 1), (None, 1), (99, 1)]
    model = fit_quality_model(docs_df, make_labels_df(spark, labels))

    scores = [
        score
        for (score,) in collect_sorted(docs_df.select(quality_score(spark, model)))
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        s >= 0.7 for s in scores
    )


def test_keeps_all_documents_without_negative_labels(spark):
    docs_df = documents(spark, [(1, SPAM), (2, None)])
    assert (
        filter_by_quality(
            docs_df, fit_quality_model(docs_df, make_labels_df(spark, []))
        ).count()
        == 2
    )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        AttentionModel,
        "fit",
        lambda _features, passage_counts, *_: passage_counts.tolist(),
    )
    docs_df = documents(spark, [(n, random_text(n, 128)) for n in range(30)])
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(300)])

    assert fit_quality_model(docs_df, labels_df, max_documents=7) == [2] * 7
    assert fit_quality_model(docs_df, labels_df, max_passages=9) == [2] * 4


def test_query_predicts_held_out_labels_without_leakage(spark, sample_folder, tmp_path):
    labels = pq.read_table(f"{sample_folder}/labels.parquet").to_pandas()
    scores = quality_scores(spark, sample_folder).toArrow()
    test_set = scores.to_pandas().merge(labels).query("held_out")
    for _, group in test_set.groupby("quality"):
        assert (group.predicted == group.quality).mean() >= 0.95

    is_held_out = labels.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2)
    assert set(test_set.doc_id) == set(labels.doc_id[is_held_out])
    labels.loc[is_held_out, "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    assert collect_sorted(quality_scores(spark, str(tmp_path))) == collect_sorted(
        scores
    )
