"""Tests that the additive model learns main effects and interactions and that the classifier scores any text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.additive_model import BoostingConfig, fit_additive_model
from starmart.llm.labels import sample_labelled_texts
from starmart.llm.quality import fit_quality_classifier, text_statistics
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text

LABEL_SCHEMA = "doc_id long, label int"


def held_out_accuracy(rule, config: BoostingConfig) -> float:
    features = np.random.default_rng(0).uniform(-1, 1, (4_000, 4))
    labels = rule(*features.T).astype(int)
    model = fit_additive_model(features[:3_000], labels[:3_000], config)
    return ((model.probabilities(features[3_000:]) >= 0.5) == labels[3_000:]).mean()


def test_main_effects_learn_interval_rule():
    assert (
        held_out_accuracy(lambda a, b, c, d: abs(c) < 0.5, BoostingConfig(pairs=0))
        > 0.97
    )


def test_learning_interactions_requires_pairwise_terms():
    def have_same_sign(a, b, c, d):
        return b * d > 0

    assert held_out_accuracy(have_same_sign, BoostingConfig(pairs=0)) < 0.6
    assert held_out_accuracy(have_same_sign, BoostingConfig(pairs=1)) > 0.95


def test_text_statistics_match_known_values():
    stats = {
        name: values[0]
        for name, values in text_statistics(
            pa.array(["Go go go.\nGo go go.\n42 ##"])
        ).items()
    }
    assert stats["repeated_line_share"] == pytest.approx(1 / 3)
    assert stats["finished_line_share"] == pytest.approx(2 / 3)
    assert stats["repeated_word_share"] == pytest.approx(3 / 8)
    assert stats["non_word_share"] == pytest.approx(2 / 8)
    assert stats["symbol_share"] == pytest.approx(2 / 25)


def test_text_statistics_are_independent_of_batching():
    batch_stats = text_statistics(pa.array(EDGE_CASE_TEXTS))
    for index, text in enumerate(EDGE_CASE_TEXTS):
        for name, values in text_statistics(pa.array([text], pa.string())).items():
            assert (
                np.isfinite(values[0]) and values[0] == batch_stats[name][index]
            ), name


def test_classifier_detects_low_quality_documents_from_full_text(spark):
    rng = random.Random(3)
    # Synthetic data: documents with odd IDs are deliberately corrupted.
    texts = {doc_id: generate_text(rng, rng.randint(20, 200)) for doc_id in range(200)}
    texts |= {doc_id: texts[doc_id].replace(" ", "### ") for doc_id in range(1, 200, 2)}
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(120)] + [
        (0, 1),
        (150, None),
        (None, 0),
        (999, 0),
    ]
    classifier = fit_quality_classifier(
        documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA), 100
    )

    held_out = {doc_id: texts[doc_id] for doc_id in range(120, 200)} | {
        201: texts[0] + " " + texts[1] * 3_000
    }
    documents_df = documents(
        spark, [*held_out.items(), *((None, text) for text in EDGE_CASE_TEXTS)]
    )
    scores = documents_df.select("doc_id", classifier.score("text")).collect()
    assert all(
        (score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in scores[: len(held_out)]
    )
    null_score, empty_score, *other_scores = (
        score for _, score in scores[len(held_out) :]
    )
    assert null_score == empty_score and all(0 <= score <= 1 for score in other_scores)


def test_sample_is_capped_and_deduplicated(spark):
    documents_df = documents(spark, [(doc_id % 10, "text") for doc_id in range(40)])
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(20)], LABEL_SCHEMA
    )
    assert sample_labelled_texts(documents_df, labels_df, max_examples=7).count() == 7


def test_score_defaults_to_half_without_training_data(spark):
    empty_df = documents(spark, {})
    classifier = fit_quality_classifier(
        empty_df, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert empty_df.select(classifier.score("text")).collect() == []
    assert documents(spark, {1: "text"}).select(classifier.score("text")).first()[
        0
    ] == pytest.approx(0.5)
