"""Tests for the corpus pipeline and its stages. The documents and email address are synthetic."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import concat, length, lit

import corpus_pipeline
from fluidledger.llm.tables import settle
from fluidledger.sources.scratch import scratch_folder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_tables,
    generate_text,
    table,
)
from tests.support.compare import collect_sorted_rows

BENCHMARK_ITEM = generate_text(30, 100)
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_drops_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_rows = [(i, generate_text(900, i), "web") for i in range(1, 5)]
    pii_text = f"{generate_text(30, 5)} Write to jo@example.com today."
    documents = [
        *clean_rows,
        (5, f"Home | News | Shop\n{pii_text}", "web"),
        (6, "spam " * 100, "web"),
        (7, clean_rows[0][1], "web"),
        (8, f"{clean_rows[1][1]} More.", "web"),
        (9, f"{generate_text(30, 9)} {BENCHMARK_ITEM}", "web"),
        (10, None, None),
    ]
    data_dir = write_corpus_tables(
        tmp_path, documents=documents, benchmark=[(1, BENCHMARK_ITEM)]
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    masked_row = (5, pii_text.replace("jo@example.com", "[EMAIL]"), "web")
    assert collect_sorted_rows(result_df, "doc_id", "text", "source") == [
        *clean_rows,
        masked_row,
    ]


@pytest.mark.parametrize(("stage", "rows"), list(zip(STAGES, [6, 9, 13, 13, 10])))
def test_each_stage_handles_edge_cases_and_extra_columns(spark, tmp_path, stage, rows):
    documents = table(spark, "documents", EDGE_CASE_DOCUMENTS)
    documents = documents.withColumn("n_chars", length("text").cast("long"))
    data_dir = write_corpus_tables(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    result_df = STAGES[stage](spark, documents, data_dir)
    actual = result_df.collect()
    assert (
        result_df.dtypes[: len(documents.columns)] == documents.dtypes
        and len(actual) == rows
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in actual
    )


def test_keeps_at_most_two_stage_outputs_on_disk(spark, tmp_path, monkeypatch):
    scratch_dir = Path(urlparse(scratch_folder(spark, "probe")).path).parent
    table_counts = []
    existing_paths = set(scratch_dir.iterdir())

    def count_tables(_, docs, __):
        table_counts.append(len(set(scratch_dir.iterdir()) - existing_paths))
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("count", count_tables)] * 4)
    result_df = corpus_pipeline.run(
        spark, write_corpus_tables(tmp_path, documents=[(1, "text")])
    )
    assert table_counts == [0, 1, 1, 1] and collect_sorted_rows(
        result_df, "doc_id"
    ) == [(1,)]


def test_build_resumes_after_failure_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    executed_stages = []
    failures = [RuntimeError("stopped")]

    def run_rules(*args):
        executed_stages.append("rules")
        return corpus_pipeline.apply_quality_rules(*args)

    def fail_once(_, docs, __):
        if failures:
            raise failures.pop()
        return docs

    def build():
        return corpus_pipeline.build_corpus(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("rules", run_rules), ("last", fail_once)]
    )
    write_corpus_tables(tmp_path, documents=[(1, BENCHMARK_ITEM), (2, "too short")])
    with pytest.raises(RuntimeError, match="stopped"):
        build()
    metrics = {"rows": 1, "characters": len(BENCHMARK_ITEM)}
    assert build().notes["report"] == {
        "rules": metrics,
        "last": metrics,
    } and executed_stages == ["rules"]
    write_corpus_tables(
        tmp_path, documents=[(3, BENCHMARK_ITEM), (4, BENCHMARK_ITEM), (5, None)]
    )
    assert collect_sorted_rows(build().read("last"), "doc_id") == [(3,), (4,)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_tables(tmp_path, documents=[], benchmark=[])
    ).isEmpty()


def test_all_stages_handle_invalid_utf8(spark, tmp_path):
    invalid_utf8 = concat(lit(generate_text(30, 1).encode()), lit(b" \xff end.")).cast(
        "string"
    )
    documents = table(spark, "documents", [(1,)]).withColumn("text", invalid_utf8)
    data_dir = write_corpus_tables(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    for stage in STAGES.values():
        documents = settle(stage(spark, documents, data_dir))
    assert documents.first().text.endswith("\N{REPLACEMENT CHARACTER} end.")
