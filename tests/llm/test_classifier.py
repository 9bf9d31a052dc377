"""Tests for the quality classifier's optimizer, feature counts and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from chartlake.llm import queries
from chartlake.llm.classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from chartlake.llm.words import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    make_df,
)


def labels(spark, rows):
    return make_df(spark, rows, doc_id="int64", quality="int32")


def test_optimizer_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    present = rng.random((60, 12)) < 0.5
    ratios = rng.normal(size=12)
    signs = np.where(present @ ratios + rng.normal(size=60) > ratios.sum() / 2, 1, -1)
    features = RaggedArray(
        np.nonzero(present)[1], np.r_[0, present.sum(axis=1).cumsum()]
    )
    vectors = present * ratios
    vectors = np.c_[
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones(60)
    ]

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2 + np.maximum(1 - signs * (vectors @ weights), 0).sum()
        )

    fitted = np.append(*dual_coordinate_descent(features, ratios, signs, cost=1.0))
    perturbed = (fitted + rng.normal(size=13) * scale for scale in (0.01, 0.1, 1) * 200)
    assert objective(fitted) <= min(map(objective, perturbed)) + 0.02


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "same", "same same", TextGenerator(1).text(2)]
    expected = [
        extract_text_features(pa.array([text], pa.string())).values.tolist()
        for text in texts
    ]
    assert [row.tolist() for row in extract_text_features(pa.array(texts))] == expected


def test_ratios_use_all_valid_labels_regardless_of_sample_size(spark):
    gen = TextGenerator(2)
    texts = [gen.text(2) if n % 3 else gen.junk() for n in range(90)]
    valid = [(n, int(n % 3 > 0)) for n in range(80)]
    invalid = [(80, None), (81, 0), (81, 1), (82, 7), (None, 1), (999, 0)]
    labels_df = labels(spark, [*valid, *valid[:3], *invalid])
    model = fit_quality_model(documents(spark, texts), labels_df, sample_documents=20)

    counts = np.ones((2, len(model.ratios)))
    for (_, label), features in zip(valid, extract_text_features(pa.array(texts))):
        counts[label, features] += 1
    negative_probs, positive_probs = counts / counts.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(
        model.ratios, np.log(positive_probs / negative_probs), atol=1e-9
    )

    unseen = [gen.text(3) if n % 2 else gen.junk() for n in range(40)]
    scores = collect_by_id(score_quality(documents(spark, unseen), model), "score")
    assert min(scores[1::2]) > max(scores[::2])


def test_all_scores_are_one_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scores = collect_by_id(
        score_quality(docs, fit_quality_model(docs, labels(spark, []))), "score"
    )
    assert scores == pytest.approx([0.5] * len(EDGE_CASE_TEXTS))


def test_classifies_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    predictions = (
        queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
