"""Tests for detecting verbatim, edited and partial benchmark leaks without false positives."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fluidledger.llm import decontamination
from fluidledger.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    smith_waterman,
)
from tests.llm.brute_force import alignment_score
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, table, words
from tests.support.compare import collect_sorted_rows

ITEM, OTHER_ITEM = words(40, 1), words(30, 2)
BENCHMARK = [
    (1, " ".join(ITEM)),
    (1, " ".join(ITEM)),
    (2, " ".join(OTHER_ITEM)),
    (3, "Zyx wvu?"),
    (4, None),
    (5, " ... "),
    (None, "这是一个虚构的测试题目"),
]


def inside(passage: list[str], seed: int) -> str:
    return " ".join([*words(50, seed), *passage, *words(50, -seed - 1000)])


@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_matches_brute_force(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == alignment_score(item, passage)
        == alignment_score(item, passage[start:end])
    )


@pytest.mark.parametrize("block_words", [500_000, 25])
def test_detects_and_scores_leaks_regardless_of_block_size(spark, block_words):
    edited = ["changed" if i % 5 == 2 else word for i, word in enumerate(ITEM)]
    rows = [
        (1, inside(ITEM, 11)),
        (2, inside([f"“{word.upper()}”," for word in ITEM], 12)),
        (3, inside(edited, 13)),
        (4, inside([*ITEM[:10], "added", *ITEM[10:30], *ITEM[32:]], 14)),
        (5, inside(ITEM[5:19], 15)),
        (6, inside(OTHER_ITEM + ITEM[:30], 16)),
        (7, "so ZYX, wvu"),
        (8, "前文。这是一个虚构的测试题目。"),
        (20, inside(ITEM[5:13], 17)),
        (21, inside(sorted(ITEM), 18)),
        *EDGE_CASE_DOCUMENTS,
    ]
    documents = table(spark, "documents", rows)
    benchmark = table(spark, "benchmark", BENCHMARK)
    result = find_leaks(
        documents, benchmark, LeakRules(block_words=block_words)
    ).collect()
    assert len(result) == len(rows)
    assert {row.doc_id: row.leaks for row in result if row.contaminated} == {
        1: [(1.0, 1, 50, 90)],
        2: [(1.0, 1, 50, 90)],
        3: [(0.7, 1, 50, 90)],
        4: [(73 / 80, 1, 50, 89)],
        5: [(0.35, 1, 50, 64)],
        6: [(1.0, 2, 50, 80), (0.75, 1, 80, 110)],
        7: [(1.0, 3, 1, 3)],
        8: [(1.0, None, 2, 13)],
    }


def test_detects_item_present_in_most_documents(spark):
    rows = [(i, " ".join(ITEM)) for i in range(200)] + [
        (500, generate_text(50, 5)),
        (501, None),
    ] * 2
    documents = table(spark, "documents", rows)
    clean_df = drop_contaminated(documents, table(spark, "benchmark", BENCHMARK))
    assert clean_df.dtypes == documents.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "leaks") == [
        (i, "extra") for i in (500, 500, 501, 501)
    ]


def test_reports_all_items_sharing_leaked_passage(spark):
    passage = words(200, 3)
    items = [(i, " ".join(passage + words(10, 100 + i))) for i in range(25)]
    edited = ["changed" if i % 5 == 2 else word for i, word in enumerate(passage)]
    rows = [
        (1, inside(passage, 11)),
        (2, inside(edited, 12)),
        (3, generate_text(5000, 13)),
    ]
    documents = table(spark, "documents", rows)
    benchmark = table(spark, "benchmark", items)
    assert {
        row.doc_id: row.leaks for row in find_leaks(documents, benchmark).collect()
    } == {
        1: [(200 / 210, i, 50, 250) for i in reversed(range(25))],
        2: [(140 / 210, i, 50, 250) for i in reversed(range(25))],
        3: [],
    }
    assert collect_sorted_rows(drop_contaminated(documents, benchmark), "doc_id") == [
        (3,)
    ]


def test_detects_partial_leak_containing_only_frequent_words(spark):
    documents = table(
        spark, "documents", [(i, " ".join(ITEM[:13])) for i in range(100)]
    )
    assert drop_contaminated(documents, table(spark, "benchmark", BENCHMARK)).isEmpty()


def test_reuses_shared_passage_alignment_across_items(monkeypatch):
    rng = np.random.default_rng(0)
    passage = rng.integers(500, size=300)
    affixes = rng.integers(500, size=(25, 2, 5))
    items = [
        np.concatenate([prefix, passage[50:250], suffix]) for prefix, suffix in affixes
    ]
    aligner = decontamination._Aligner(passage)
    processed = []
    advance = aligner._advance
    monkeypatch.setattr(
        aligner,
        "_advance",
        lambda state, tokens: processed.extend(tokens) or advance(state, tokens),
    )
    assert list(map(aligner.align, items)) == [
        smith_waterman(item, passage) for item in items
    ]
    assert len(processed) < sum(map(len, items)) / 3


def test_common_phrases_do_not_match_short_items(spark):
    items = [(1, "What is the capital of Zyxland?"), (2, "Yes"), (3, "of the")]
    common_phrase = "Yes, and what is the name of the town?"
    rows = [(i, f"{generate_text(50, i)} {common_phrase}") for i in range(10)]
    rows += [(10, f"{generate_text(50, 10)} What is the capital of Zyxland?")]
    result = find_leaks(
        table(spark, "documents", rows), table(spark, "benchmark", items)
    )
    assert collect_sorted_rows(result.filter("contaminated"), "doc_id", "leaks") == [
        (10, [(1.0, 1, 50, 56)])
    ]


def test_handles_empty_documents_or_benchmark(spark):
    documents = table(spark, "documents", [(1, " ".join(ITEM))])
    assert collect_sorted_rows(
        find_leaks(documents, table(spark, "benchmark", []))
    ) == [(1, False, [])]
    assert find_leaks(
        documents.limit(0), table(spark, "benchmark", BENCHMARK)
    ).isEmpty()
