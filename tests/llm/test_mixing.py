"""Tests for temperature sampling weights and gap-free scheduling of each source's token quota."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from fluidledger.llm.mixing import MixTarget, mix_sources, temperature_weights
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, table
from tests.support.compare import assert_same_rows, collect_sorted_rows

SOURCE_TOTALS = [("web", 9000), ("books", 900), (None, 100)]
SOURCES = ["web"] * 240 + ["books"] * 30 + [None] * 15
SKEWED_DOCUMENTS = [
    (i, generate_text(5 + i % 20, i), source) for i, source in enumerate(SOURCES)
]


def weights(spark, **target_kwargs):
    totals = spark.createDataFrame(SOURCE_TOTALS, "source string, tokens long")
    return temperature_weights(totals, MixTarget(**target_kwargs)).collect()


def test_exponent_achieves_target_entropy(spark):
    rows = weights(spark, entropy=0.8, max_epochs=100)
    assert -sum(row.weight * math.log(row.weight, 3) for row in rows) == pytest.approx(
        0.8, 1e-5
    )
    raw_weights = [(row.tokens / 10_000) ** row.exponent for row in rows]
    assert [row.weight for row in rows] == pytest.approx(
        [w / sum(raw_weights) for w in raw_weights]
    )


def test_max_epochs_caps_upsampling(spark):
    rows = weights(spark, entropy=1.0, max_epochs=3)
    assert max(row.quota / row.tokens for row in rows) == 3


def test_exponent_is_clamped_between_uniform_and_proportional_weights(spark):
    assert weights(spark, entropy=0.1)[0].exponent == 1
    assert weights(spark, entropy=1.0, max_epochs=100)[0].exponent == 0
    with pytest.raises(ValueError, match="epochs"):
        weights(spark, budget_tokens=50_000)


def test_reads_each_source_in_full_epochs_of_shuffled_blocks(spark, spark_at_scale):
    target = MixTarget(budget_tokens=3000, block_tokens=40)
    mixed = mix_sources(table(spark, "documents", SKEWED_DOCUMENTS), target).collect()
    by_source = defaultdict(list)
    for row in sorted(mixed, key=lambda row: row.position):
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        offsets = [0, *accumulate(row.n_tokens for row in source_rows)]
        assert [row.token_offset for row in source_rows] == offsets[:-1]
        assert offsets[-2] < round(3000 * source_rows[0].weight) <= offsets[-1]
        read_counts = Counter(row.doc_id for row in source_rows)
        distinct_counts = {
            read_counts[i]
            for i, _, doc_source in SKEWED_DOCUMENTS
            if doc_source == source
        }
        assert distinct_counts <= {source_rows[-1].epoch, source_rows[-1].epoch + 1}
    first_epoch, second_epoch = (
        [row.block for row in by_source[None] if row.epoch == e] for e in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    mixed_at_scale = mix_sources(
        table(spark_at_scale, "documents", SKEWED_DOCUMENTS[::-1]), target
    )
    assert_same_rows(collect_sorted_rows(mixed_at_scale), list(map(tuple, mixed)))


def test_single_source_of_edge_cases_is_read_once_and_preserves_columns(spark):
    documents = table(spark, "documents", EDGE_CASE_DOCUMENTS)
    mixed = mix_sources(documents.withColumn("epoch", documents.row))
    assert mixed.columns[: len(documents.columns)] == documents.columns
    expected = [
        (i, text, 0, "extra")
        for i, text in EDGE_CASE_DOCUMENTS
        if i not in (901, 902, 903)
    ]
    assert_same_rows(
        collect_sorted_rows(mixed, "doc_id", "text", "epoch", "quota"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, "documents", [])).isEmpty()
