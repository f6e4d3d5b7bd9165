"""Tests for the quality model: positive-unlabelled training, evaluated on held-out documents."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from fluidledger.llm import quality_model, queries
from fluidledger.llm.quality_model import (
    estimate_prior,
    non_negative_risk_gradient,
    score_quality,
)
from fluidledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_tables,
    generate_text,
    table,
    words,
)
from tests.support.compare import collect_sorted_rows


def test_predicts_held_out_labels_and_estimates_class_prior(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    rows = queries.quality_scores(spark, sample_dir).join(labels, "doc_id").collect()
    for quality in (0, 1):
        predicted = [
            row.predicted for row in rows if row.held_out and row.quality == quality
        ]
        assert predicted.count(quality) >= 0.9 * len(predicted) > 0
    assert rows[0].prior == pytest.approx(
        np.mean([row.quality for row in rows]), abs=0.08
    )


def test_separates_classes_that_differ_only_in_vocabulary(spark):
    rng = Random(0)
    common_words = words(300, 0)
    topic_words = (words(30, 1), words(30, 2))
    texts = [
        rng.choices(common_words + topic_words[i % 3 == 0] * 4, k=150)
        for i in range(900)
    ]
    documents = table(
        spark, "documents", [(i, " ".join(text)) for i, text in enumerate(texts)]
    )
    trusted_df = documents.filter("doc_id % 3 = 1")
    unlabelled_rows = (
        score_quality(documents, trusted_df, sample_rows=500)
        .filter("doc_id % 3 != 1")
        .collect()
    )
    assert (
        np.mean(
            [(row.score >= 0.5) == (row.doc_id % 3 == 2) for row in unlabelled_rows]
        )
        >= 0.95
    )


def test_detects_low_quality_pattern_missing_from_sample(spark, monkeypatch):
    # Synthetic texts: good prose, common spam and, from ID 1900 on, a rare number-heavy pattern.
    texts = [
        generate_text(60 + i % 50, i) if i % 4 else "spam!! " * 80 for i in range(1900)
    ]
    texts += [
        generate_text(60 + i % 40, i) + " 4711 0815 90210 31337 555"
        for i in range(1900, 2000)
    ]
    documents = table(spark, "documents", list(enumerate(texts)))
    original_sample = quality_model._sample
    monkeypatch.setattr(
        quality_model,
        "_sample",
        lambda df, size: original_sample(df.filter("doc_id < 1900"), size),
    )
    trusted_df = documents.filter("doc_id % 2 = 1 AND doc_id < 1900")
    scored_rows = score_quality(documents, trusted_df, sample_rows=1000).collect()
    positive_ids = {row.doc_id for row in scored_rows if row.score >= 0.5}
    assert len(positive_ids & set(range(1900, 2000))) <= 5
    assert (
        np.mean([(i in positive_ids) == (i % 4 == 2) for i in range(0, 1900, 2)])
        >= 0.95
    )


def test_held_out_and_negative_labels_do_not_affect_scores(spark, tmp_path_factory):
    documents = [
        (i, generate_text(60, i) if i % 4 else "spam!! " * 50) for i in range(80)
    ]
    held_out_ids = {i for i, _ in documents if zlib.crc32(str(i).encode()) % 5 == 0}
    training_labels = [(i, 1) for i in range(40) if i % 4 and i not in held_out_ids]
    all_labels = (
        training_labels
        + [(i, 1) for i in held_out_ids]
        + [(i, 0) for i in range(40, 80) if i not in held_out_ids]
    )

    def compute_scores(labels):
        data_dir = write_corpus_tables(
            tmp_path_factory.mktemp("data"), documents=documents, labels=labels
        )
        return collect_sorted_rows(queries.quality_scores(spark, data_dir))

    baseline = compute_scores(training_labels)
    assert (
        baseline == compute_scores(all_labels)
        and {row[0] for row in baseline if row[1]} == held_out_ids
    )


def test_prior_is_ratio_of_upper_tails():
    trusted_histogram = np.array([0, 0, 1000, 3000])
    assert estimate_prior(
        trusted_histogram, np.array([2500, 1500, 1500, 4500])
    ) == pytest.approx(0.6)


def test_negative_risk_estimate_reverses_gradient():
    trusted = np.array([[1.0]])
    unlabelled = np.array([[-1.0]])
    weights = np.array([1.0])
    assert non_negative_risk_gradient(trusted, unlabelled, 0.2, weights) < 0
    assert non_negative_risk_gradient(trusted, unlabelled, 0.8, weights) > 0


def test_edge_case_scores_depend_only_on_text(spark):
    trusted_df = table(spark, "labels", [(908,), (908,), (None,), (12345,)])
    scored_rows = collect_sorted_rows(
        score_quality(table(spark, "documents", EDGE_CASE_DOCUMENTS), trusted_df)
    )
    scores = {doc_id: score for doc_id, score, _ in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row[1] <= 1 for row in scored_rows
    )
    assert scores[901] == scores[902] and scores[None] == scores[908]


def test_handles_empty_documents_or_trusted_set(spark):
    documents = table(spark, "documents", [(1, "text")])
    empty_df = table(spark, "documents", [])
    assert collect_sorted_rows(score_quality(documents, empty_df)) == [(1, 0.5, 0.5)]
    assert score_quality(empty_df, documents).isEmpty()
