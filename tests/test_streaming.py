"""Tests for exactly-once stream processing across failure points and batch boundaries."""

from __future__ import annotations

import os
import random
import time
from functools import partial

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fluidledger.preparation.lookups import LookupPaths
from fluidledger.session import BATCH_BYTES
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import table_path
from fluidledger.streaming import deliveries, downloads
from tests.support.awkward import write_edge_case_tables
from tests.support.build import (
    make_delivery_row,
    make_export_lines,
    make_disclosure_row,
    make_raw_table,
)
from tests.support.compare import SqlOracle, assert_same_rows, collect_sorted_rows
from tests.support.faults import stopped_after_commit, stopped_before_commit


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("data"), seed=3)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def run_with_injected_failures(start_query, write_first_batch, write_second_batch):
    """Fail batch one between commit and checkpoint, fail batch two before commit, then resume."""
    write_first_batch()
    with stopped_after_commit():
        start_query().awaitTermination()
    write_second_batch()
    with stopped_before_commit():
        start_query().awaitTermination()
    start_query().awaitTermination()


def make_landing_batches(landing_dir, *tables):
    """Return one callable per table that writes it to the landing directory.

    Each file's mtime is a month older than the previous one's, as can happen with copied files.
    """

    def write_batch(index, table):
        pq.write_table(table, landing_dir / f"{index}.parquet")
        os.utime(
            landing_dir / f"{index}.parquet", (time.time() - index * 30 * 86_400,) * 2
        )

    return [partial(write_batch, index, table) for index, table in enumerate(tables)]


@pytest.mark.parametrize(
    ("definition", "table"),
    [
        ("stream_clean_enrich", "rows"),
        ("stream_latest_submissions", "latest"),
        ("stream_monthly_activity", "activity"),
    ],
)
def test_handles_out_of_order_rows(
    spark, data_dir, landing, tmp_path, definition, table
):
    output = f"{tmp_path}/output"
    lookups = LookupPaths.in_folder(data_dir)
    start_query = {
        "rows": lambda: deliveries.start_enriched_rows(
            spark, str(landing), lookups, output
        ),
        "latest": lambda: deliveries.start_latest_submissions(
            spark, str(landing), output
        ),
        "activity": lambda: deliveries.start_monthly_activity(
            spark, str(landing), output
        ),
    }[table]
    rows = pq.read_table(table_path(data_dir, "disclosure_updates"))
    shuffled = rows.take(random.Random(6).sample(range(len(rows)), len(rows)))

    run_with_injected_failures(
        start_query, *make_landing_batches(landing, shuffled[:250], shuffled[250:])
    )
    _, expected = SqlOracle(data_dir).result(definition)
    assert_same_rows(
        collect_sorted_rows(read_current_table(spark, output, table)), expected
    )


def read_current_table(spark, output, table_name):
    store = TableStore(spark, output)
    return (
        deliveries.read_latest_submissions(store)
        if table_name == "latest"
        else store.read(table_name)
    )


@pytest.mark.parametrize(
    ("start", "history"),
    [
        (deliveries.start_latest_submissions, "latest"),
        (deliveries.start_monthly_activity, "jobs"),
    ],
)
def test_batch_appends_without_rewriting_history(
    spark, landing, tmp_path, start, history
):
    output, seen_folders = f"{tmp_path}/output", set()
    for wells in (range(1, 501), range(600, 602)):
        rows = [make_delivery_row("2026-01-28", well=str(well)) for well in wells]
        make_raw_table(spark, "disclosure_updates", rows).write.parquet(
            f"{landing}/{wells[0]}"
        )
        start(spark, str(landing), output).awaitTermination()
        new_folders = set(TableStore(spark, output).folders(history)) - seen_folders
        assert spark.read.parquet(*new_folders).count() == len(wells)
        seen_folders |= new_folders


def test_backlog_is_batched_and_compacted(
    spark, data_dir, landing, tmp_path, monkeypatch
):
    monkeypatch.setattr("fluidledger.sources.store.FOLD_EVERY", 2)
    session = spark.newSession()
    output = f"{tmp_path}/output"
    session.conf.set(BATCH_BYTES, 1)
    rows = pq.read_table(table_path(data_dir, "disclosure_updates"))
    for write_batch in make_landing_batches(
        landing, rows[:100], rows[100:250], rows[250:]
    ):
        write_batch()
    deliveries.start_latest_submissions(
        session, str(landing), output
    ).awaitTermination()
    store = TableStore(spark, output)
    assert (store.version, len(store.folders("latest"))) == (3, 2)
    _, expected = SqlOracle(data_dir).result("stream_latest_submissions")
    assert_same_rows(
        collect_sorted_rows(deliveries.read_latest_submissions(store)), expected
    )


def test_empty_download_is_flagged_and_late_part_file_fails_stream(
    spark, landing, tmp_path
):
    output = f"{tmp_path}/output"
    start_query = partial(
        downloads.start_source_monitor, spark, str(landing), None, None, output
    )
    (landing / "1.txt").touch()
    start_query().awaitTermination()
    assert ("HEADER_MISSING",) in collect_sorted_rows(
        TableStore(spark, output).read("findings"), "check_name"
    )
    (landing / "1-rest.txt").write_text("more")
    with pytest.raises(Exception, match="after it was judged"):
        start_query().awaitTermination()


def test_supplier_alerts_are_deduplicated(spark, data_dir, landing, tmp_path):
    output = f"{tmp_path}/output"
    supplier_map = table_path(data_dir, "supplier_map")
    start_query = partial(
        deliveries.start_supplier_alerts, spark, str(landing), supplier_map, output
    )
    rows = pq.read_table(table_path(data_dir, "disclosure_updates"))
    is_january = pc.month(pc.field("delivered_on")) == 1

    run_with_injected_failures(
        start_query,
        *make_landing_batches(
            landing, rows.filter(is_january), rows.filter(~is_january)
        ),
    )
    _, expected = SqlOracle(data_dir).result("stream_unmatched_suppliers")
    assert_same_rows(
        collect_sorted_rows(TableStore(spark, output).read("alerts")), expected
    )


def test_baseline_persists_across_restarts_and_malformed_downloads(
    spark, landing, tmp_path
):
    def write_download(file_id, row_count):
        lines = (
            make_export_lines([make_disclosure_row(supplier=None)] * row_count)
            if row_count
            else ["Service unavailable"]
        )
        (landing / f"{file_id}.txt").write_text("\n".join(lines), encoding="utf-8")

    output = f"{tmp_path}/output"
    start_query = partial(
        downloads.start_source_monitor, spark, str(landing), None, None, output
    )
    run_with_injected_failures(
        start_query,
        partial(write_download, 1, row_count=4),
        partial(write_download, 2, row_count=0),
    )
    write_download(3, row_count=3)
    start_query().awaitTermination()

    findings_df = (
        TableStore(spark, output)
        .read("findings")
        .filter("check_name NOT IN ('PREAMBLE', 'DELIMITER')")
    )
    assert collect_sorted_rows(
        findings_df, "file_id", "check_name", "baseline_file_id", "expected"
    ) == [
        (1, "PASSED", None, None),
        (2, "HEADER_MISSING", 1, None),
        (3, "ROW_COUNT_DECREASED", 1, 4),
    ]


def test_rejects_existing_output_without_checkpoint(spark, landing, tmp_path):
    TableStore(spark, f"{tmp_path}/output").commit(batch=3)
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        deliveries.start_monthly_activity(spark, str(landing), f"{tmp_path}/output")
