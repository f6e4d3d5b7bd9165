"""Tests for text statistics and rule-based line and document filtering."""

from __future__ import annotations

from random import Random

from fluidledger.llm import queries
from fluidledger.llm.line_rules import evaluate_documents, filter_clean_documents
from fluidledger.llm.tables import read_corpus_table
from tests.llm.brute_force import compute_text_stats
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, table
from tests.support.compare import assert_same_rows, collect_sorted_rows

STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
REMOVED = ("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines")


def test_text_stats_match_brute_force(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "\n", "<#>\t", "a\r\n"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 90)))) for i in range(200)
    ]
    rows += EDGE_CASE_DOCUMENTS
    result = evaluate_documents(table(spark, "documents", rows))
    assert_same_rows(
        collect_sorted_rows(result, "doc_id", *STAT_COLUMNS),
        [(i, *compute_text_stats(t)) for i, t in rows],
    )


def test_rules_remove_matching_lines_and_preserve_blank_lines(spark):
    first = generate_text(60, 1)
    last = generate_text(60, 2)
    noise_lines = [
        "Home | News | Sport | Weather.",
        "« Next page »",
        "Copyright 2020 Example. All rights reserved.",
        "a caption without an end",
        "BUY!! NOW!! CHEAP!!",
        "win$$$ big$$$ today.",
    ]
    result = evaluate_documents(
        table(spark, "documents", [(1, "\n".join([first, "", *noise_lines, last]))])
    )
    assert collect_sorted_rows(result, *REMOVED) == [(2, 1, 3)]
    assert collect_sorted_rows(result, "clean_text", "kept") == [
        (f"{first}\n\n{last}", True)
    ]


def test_drops_documents_with_too_much_text_removed_and_preserves_schema(spark):
    text = generate_text(30, 1)
    menu = " | ".join(generate_text(20, 2).split())
    rows = [
        (1, text),
        (1, text),
        (2, f"{text}\n{menu}"),
        (None, f"Log in\n{text}"),
        (4, None),
    ]
    documents = table(spark, "documents", rows)
    clean_df = filter_clean_documents(documents)
    assert clean_df.dtypes == documents.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text", "verdict") == [
        (i, text, "extra") for i in (None, 1, 1)
    ]


def test_filter_results_match_quality_labels(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    result = (
        queries.line_rule_verdicts(spark, sample_dir).join(labels, "doc_id").collect()
    )
    matches = [row.kept == bool(row.quality) for row in result if row.n_words >= 20]
    assert sum(matches) >= 0.98 * len(matches)


def test_plan_has_no_shuffle_or_python_udfs(spark, sample_dir):
    plan = (
        queries.line_rule_verdicts(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        keyword in plan.toString() for keyword in ("Exchange", "Python", "Arrow")
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(table(spark, "documents", [])).isEmpty()
