"""Tests for the landing file monitor: thresholds, baselines, findings and exit codes."""

from __future__ import annotations

import pytest

from fluidledger import cli
from fluidledger.monitor import queries
from fluidledger.monitor.baselines import load_baselines
from fluidledger.monitor.run import SourceDriftError, check_downloads
from tests.support.build import make_export_lines, make_disclosure_row
from tests.support.compare import collect_sorted_rows


def write_landing_files(landing_dir, **file_specs):
    landing_dir.mkdir()
    for name, (row_count, null_licensee_count) in file_specs.items():
        disclosures = [
            make_disclosure_row(
                well=str(n), licensee=None if n < null_licensee_count else "A"
            )
            for n in range(row_count)
        ]
        (landing_dir / f"{name}.txt").write_text(
            "\n".join(make_export_lines(disclosures)), encoding="utf-8"
        )
    return str(landing_dir)


@pytest.fixture
def supplier_map(tmp_path):
    (tmp_path / "map.csv").write_text("Variant,Canonical\nother,acme\n")
    return str(tmp_path / "map.csv")


def test_validates_files_against_saved_baseline(spark, tmp_path, supplier_map):
    baselines_dir = f"{tmp_path}/baselines"
    initial_dir = write_landing_files(tmp_path / "first", f8=(5, 5), f9=(100, 0))
    check_downloads(
        spark, initial_dir, baselines_dir, supplier_map, save=True
    ).raise_unless_passed()

    later_dir = write_landing_files(
        tmp_path / "later",
        f1=(100, 0),
        f2=(99, 0),
        f3=(150, 0),
        f4=(151, 0),
        f5=(100, 5),
        f6=(100, 6),
    )
    result = check_downloads(spark, later_dir, baselines_dir, supplier_map)
    assert collect_sorted_rows(
        result.findings, "file_id", "check_name", "expected", "actual"
    ) == [
        (1, "PASSED", None, None),
        (2, "ROW_COUNT_DECREASED", 100, 99),
        (3, "PASSED", None, None),
        (4, "ROW_COUNT_LARGE_INCREASE", 100, 151),
        (5, "PASSED", None, None),
        (6, "NULL_RATE_SPIKE", 0, 0.06),
    ]
    assert collect_sorted_rows(result.unchanged_files()) == [(1,)]
    with pytest.raises(SourceDriftError, match="3 finding"):
        result.raise_unless_passed()
    assert collect_sorted_rows(
        load_baselines(spark, baselines_dir), "baseline_no", "file_id"
    ) == [(1, 8), (2, 9)]

    check_downloads(
        spark, f"{later_dir}/f2.txt", baselines_dir, supplier_map, save=True
    )
    assert check_downloads(
        spark, f"{later_dir}/f2.txt", baselines_dir, supplier_map
    ).passed()


def test_exit_code_distinguishes_pass_failure_and_missing_input(
    spark, tmp_path, supplier_map, capsys
):
    landing_dir = write_landing_files(tmp_path / "landed", f1=(3, 0))
    assert cli.main(["monitor", landing_dir, "--supplier-map", supplier_map]) == 0
    assert cli.main(["monitor", landing_dir]) == 1
    stdout = capsys.readouterr().out
    assert (
        "UNMATCHED_SUPPLIERS" in stdout
        and "not in the supplier map\tACME\t3 row(s)" in stdout
    )
    assert cli.main(["monitor", f"{tmp_path}/nowhere"]) == 2


def test_zero_byte_download_fails(spark, tmp_path, supplier_map, capsys):
    landing_dir = write_landing_files(tmp_path / "landed", f1=(3, 0))
    (tmp_path / "landed" / "f2.txt").touch()
    assert cli.main(["monitor", landing_dir, "--supplier-map", supplier_map]) == 1
    assert "2\tHEADER_MISSING" in capsys.readouterr().out


def test_saving_baseline_twice_returns_same_profiles(spark, sample_dir, tmp_path):
    first_profiles = collect_sorted_rows(
        queries.save_source_baseline(spark, sample_dir, f"{tmp_path}/saved")
    )
    assert (
        collect_sorted_rows(
            queries.save_source_baseline(spark, sample_dir, f"{tmp_path}/saved")
        )
        == first_profiles
    )


def test_hashes_match_iff_downloads_are_duplicates(spark, sample_dir):
    duplicates_df = queries.detect_repeated_downloads(spark, sample_dir)
    files = duplicates_df.join(
        queries.save_source_baseline(spark, sample_dir), "file_id"
    ).collect()
    for original_col, hash_col in (
        ("same_file_as", "file_hash"),
        ("same_rows_as", "fingerprint"),
    ):
        pairs = {(file[original_col], file[hash_col]) for file in files}
        assert (
            len(pairs)
            == len(dict(pairs))
            == len({digest for _, digest in pairs})
            < len(files)
        )
