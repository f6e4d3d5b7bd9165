"""Tests for PII patterns, CRF inference and the tagger. All names, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fluidledger.llm import crf, queries
from fluidledger.llm.pii import find_personal_data, mask_personal_data, train_tagger
from fluidledger.llm.pii_examples import generate_synthetic_examples
from fluidledger.llm.pii_patterns import BASE_KINDS, base_spans
from tests.llm.brute_force import find_pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_tables,
    generate_text,
    table,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

TEXT_FRAGMENTS = [
    *"a@.-+ (é",
    "1",
    "255",
    "256",
    "0007",
    "b.c",
    "4111 1111 ",
    "1111-1111",
    "1.2.3",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert base_spans(text) == find_pattern_spans(text)


def test_patterns_run_in_linear_time_on_long_tokens():
    assert base_spans("a" * 300_000 + " @ " + "9" * 300_000 + ".1.1.1") == []


def test_viterbi_and_marginals_match_brute_force(monkeypatch):
    monkeypatch.setattr(crf, "_WIDEST_RUN", 2)
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 0, 4])
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    expected_labels = []
    expected_marginals = np.zeros((12, 3))
    expected_transitions = np.zeros((3, 3))
    for tokens in filter(len, np.split(np.arange(12), lengths.cumsum())):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        scores = emissions[tokens, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        expected_labels += paths[scores.argmax()].tolist()
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            expected_marginals[tokens, path] += probability
            np.add.at(expected_transitions, (path[:-1], path[1:]), probability)
    assert crf.viterbi(emissions, transitions, lengths).tolist() == expected_labels
    actual_marginals, actual_transitions = crf.marginals(
        emissions, transitions, lengths
    )
    assert np.allclose(actual_marginals, expected_marginals) and np.allclose(
        actual_transitions, expected_transitions
    )


def test_tagger_is_accurate_on_held_out_sentences(spark, tagger):
    texts, labelled_spans = zip(
        *generate_synthetic_examples(spark, 400, seed=1).collect()
    )
    expected = {(i, *span) for i, spans in enumerate(labelled_spans) for span in spans}
    predicted = {
        (i, *span) for i, spans in enumerate(tagger.spans(texts)) for span in spans
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_masks_pii_missed_by_patterns_and_preserves_other_text(spark, tagger):
    masked_by_text = {
        "😀 write to jo@example.com or call (212) 555-0147.": "😀 write to [EMAIL] or call [PHONE].",
        "ask Dr. Imogen Vale about 078-05-1120 now": "ask Dr. [NAME] about [NATIONAL_ID] now",
        "use password=9f3c1ab07d5e44c2aa on 10.0.0.1": "use password=[SECRET] on [IP]",
        "from 10.1.2.3@example.org": "from [EMAIL]",
    }
    clean_texts = [
        "on 2019-04-14, 1,250,000 people got version 3.2.1 from 999.168.10.200",
        generate_text(500, 1),
    ]
    clean_texts += [
        "order 4111 1111 1111 1112 failed",
        *(text for _, text in EDGE_CASE_DOCUMENTS),
    ]
    documents = table(
        spark, "documents", [(None, text) for text in [*masked_by_text, *clean_texts]]
    )
    result_df = mask_personal_data(documents, tagger)
    assert result_df.dtypes == documents.dtypes
    assert_same_rows(
        collect_sorted_rows(result_df, "text"),
        [(text,) for text in [*masked_by_text.values(), *clean_texts]],
    )


def test_query_counts_hashes_and_preserves_base_spans(spark, tmp_path):
    text = "é +44 20 7946 0958, 4111-1111-1111-1111 by a@b.co and c@d.io, then call 555-0147 today"
    rows = [(1, text), *EDGE_CASE_DOCUMENTS]
    result_df = queries.personal_data_spans(
        spark, write_corpus_tables(tmp_path, documents=rows)
    )
    expected = []
    for doc_id, content in rows:
        spans = find_pattern_spans(content)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        tagger_span = f",phone:{len(text) - 14}:{len(text) - 6}" * (doc_id == 1)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc_id, *counts, digest, serialized_spans + tagger_span))
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_handles_empty_documents_or_training_data(spark, tagger):
    assert find_personal_data(table(spark, "documents", []), tagger).isEmpty()
    untrained_tagger = train_tagger(generate_synthetic_examples(spark, 5).limit(0))
    result_df = find_personal_data(
        table(spark, "documents", [(1, "a@b.co"), (2, None)]), untrained_tagger
    )
    assert collect_sorted_rows(result_df, "doc_id", "spans") == [
        (1, [("email", 0, 6)]),
        (2, []),
    ]
