"""Tests that block anchors find the same duplicate substrings as brute-force window comparison."""

from __future__ import annotations

from random import Random

import duckdb
import pytest

from fluidledger.llm import queries
from fluidledger.llm.substrings import remove_repeated_passages
from fluidledger.specs import spec_sql
from tests.llm.brute_force import deduplicate_substrings, split_words
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table, words
from tests.support.compare import assert_same_rows, collect_sorted_rows


def assert_equals_brute_force(spark, rows, **options):
    actual = remove_repeated_passages(
        table(spark, "documents", rows), **options
    ).collect()
    expected = deduplicate_substrings(rows, options.get("window", 13))
    assert_same_rows(
        [(row.doc_id, row.n_words, split_words(row.text)) for row in actual], expected
    )
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text)) for row in actual
    )


def test_detects_full_window_at_any_offset_and_ignores_shorter_matches(spark):
    rows = list(EDGE_CASE_DOCUMENTS)
    for offset in range(8):
        for length in (12, 13):
            shared_words = words(length, 100 * offset + length)
            doc_id = 100 * offset + 2 * length
            rows.append((doc_id, " ".join(words(offset, -doc_id) + shared_words)))
            rows.append((doc_id + 1, "\n".join(["x", *shared_words, "y"])))
    assert_equals_brute_force(spark, rows)


@pytest.mark.parametrize(("window", "passes"), [(13, 3), (6, 1)])
def test_handles_high_frequency_blocks_from_two_word_vocabulary(
    spark_at_scale, window, passes
):
    rng = Random(window)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(120)]
    assert_equals_brute_force(spark_at_scale, rows, window=window, passes=passes)


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    passage = " ".join(words(40, 1))
    rows = [(1, f"first {passage}"), (2, f"own\twords\n{passage}\nlast  line")]
    result_df = remove_repeated_passages(table(spark, "documents", rows))
    assert collect_sorted_rows(result_df, "doc_id", "text", "repeats") == [
        (1, rows[0][1], []),
        (2, "own\twords\nlast  line", [(2, 42)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, "documents", [])).isEmpty()


def test_query_matches_sql_spec(spark, sample_dir):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = db.execute(spec_sql("repeated_passages")).fetchall()
    assert_same_rows(
        collect_sorted_rows(queries.repeated_passages(spark, sample_dir)), expected
    )
