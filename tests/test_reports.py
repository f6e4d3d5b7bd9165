"""Compare approximate aggregates with exact results, and test reports on small synthetic inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fluidledger.preparation.amounts import with_amounts
from fluidledger.preparation.cleaning import clean_rows
from fluidledger.reports import audits, estimates, market, queries
from fluidledger.reports.production import compare_outcomes_by_usage, job_outcomes
from fluidledger.schema import (
    FORMATION,
    PRODUCT,
    PURPOSE,
    RAW_TABLE_SCHEMAS,
    SUPPLIER,
    WELL,
)
from tests.support.awkward import write_edge_case_tables
from tests.support.build import (
    make_disclosure_row,
    make_df,
    make_raw_table,
    format_timestamp,
    write_tables,
)
from tests.support.compare import SqlOracle, collect_sorted_rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_edge_case_tables(tmp_path_factory.mktemp("data"))


def test_approx_well_counts_are_close_to_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT cas_hmirc, coalesce(start_year::VARCHAR, 'all'), count(*),
               count(DISTINCT well_licence_number)
        FROM clean_disclosure_rows WHERE cas_hmirc IS NOT NULL AND start_year IS NOT NULL
        GROUP BY cas_hmirc, ROLLUP (start_year)"""
    expected = sorted(SqlOracle(data_dir).select(exact_sql, "clean_disclosure_rows")[1])
    actual = collect_sorted_rows(queries.approx_wells_per_chemical(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.03
    )


def test_sketches_stay_small_and_merge_without_double_counting(spark, tmp_path):
    df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS well_licence_number",
        "'1' AS cas_hmirc",
        "int(id div 300000) AS start_year",
    )
    sketches_df = estimates.store_well_sketches(df, str(tmp_path))
    assert all(len(sketch.wells) < 20_000 for sketch in sketches_df.collect())
    well_counts = dict(
        collect_sorted_rows(
            estimates.estimate_wells_per_chemical(sketches_df), "period", "approx_wells"
        )
    )
    assert well_counts == pytest.approx(
        {"0": 300_000, "1": 300_000, "all": 400_000}, rel=0.03
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = """
        SELECT additive_purpose, cas_hmirc, list_sort(list(normalized_concentration))
        FROM normalize_amounts
        WHERE additive_purpose IS NOT NULL AND normalized_concentration IS NOT NULL
          AND cas_hmirc NOT IN (FROM undisclosed_cas)
        GROUP BY ALL"""
    groups = sorted(SqlOracle(data_dir).select(exact_sql, "normalize_amounts")[1])
    actual = collect_sorted_rows(
        queries.approx_concentration_quantiles(spark, data_dir)
    )
    assert [row[:3] for row in actual] == [
        (purpose, cas, len(values)) for purpose, cas, values in groups
    ]
    for row, (_, _, values) in zip(actual, groups):
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((quantile + 0.005) * len(values))]
            )


def test_attributes_production_to_latest_preceding_treatment(spark):
    first_job_rows = [
        make_disclosure_row(
            start=format_timestamp("2020-01-20"),
            purpose=purpose,
            quantity=quantity,
            water="50",
        )
        for purpose, quantity in {
            "D": "9",
            "A": "8",
            "C": "7",
            "B": "1",
            None: "999",
        }.items()
    ]
    other_rows = [
        make_disclosure_row(start=format_timestamp("2020-04-02"), purpose="A"),
        make_disclosure_row(well="2", purpose=None),
        make_disclosure_row(start=None),
    ]
    oil_by_month = {
        (2020, 1): 1.0,
        (2020, 2): 2.0,
        (2020, 4): 4.0,
        (2020, 5): 8.0,
        (2021, 4): 16.0,
        (2021, 5): 32.0,
    }
    records = [
        (" 001", dt.date(*month, 15), volume, None)
        for month, volume in oil_by_month.items()
    ]
    records += [
        ("1", dt.date(2020, 2, 1), 0.5, 3.0),
        ("1", dt.date(2020, 3, 1), math.nan, -1.0),
    ]
    records += [(None, None, 9.0, 9.0), ("1", None, 9.0, 9.0)]
    numbered_records = [(row_no, *record) for row_no, record in enumerate(records)]
    production_df = make_df(
        spark, RAW_TABLE_SCHEMAS["well_production"], numbered_records
    )

    assert collect_sorted_rows(
        job_outcomes(clean(spark, first_job_rows + other_rows), production_df)
    ) == [
        ("1", dt.date(2020, 1, 20), 50.0, "A + C + D", 3, 4.5, 2.0),
        ("1", dt.date(2020, 4, 2), None, "A", 2, 24.0, None),
        ("2", dt.date(2020, 5, 1), None, None, 0, None, None),
    ]


def clean(spark, disclosures):
    return clean_rows(make_raw_table(spark, "disclosures", disclosures))


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_compares_outcomes_by_additive_usage_within_formation(request, session):
    spark = request.getfixturevalue(session)
    start_date = dt.date(2020, 5, 1)
    job_key_ddl = "well_licence_number string, start_date date"
    jobs = [
        (12, 0.1, None),
        (12, 0.2, 5.0),
        (12, 9.0, None),
        (12, 4.0, None),
        (11, 99.0, 99.0),
    ]
    outcomes_df = make_df(
        spark,
        f"{job_key_ddl}, reported_months long, oil_m3 double, gas_e3m3 double",
        [(str(n), start_date, *metrics) for n, metrics in enumerate(jobs)],
    )
    wells_df = make_df(
        spark, f"{WELL} string, {FORMATION} string", [(str(n), "F") for n in range(5)]
    )
    usage_rows = [
        ("0", "Gel", "A"),
        ("0", "Gel", "A"),
        ("1", "Gel", None),
        ("2", "Gel", "A"),
    ]
    usage_rows += [("3", None, "A"), ("4", "Gel", "A")]
    usage_df = make_df(
        spark,
        f"{job_key_ddl}, {PURPOSE} string, {SUPPLIER} string, {PRODUCT} string",
        [
            (well, start_date, purpose, supplier, None)
            for well, purpose, supplier in usage_rows
        ],
    )
    assert collect_sorted_rows(
        compare_outcomes_by_usage(outcomes_df, wells_df, usage_df)
    ) == [
        ("F", "purpose", "Gel", 3, 1, 9.3 / 3, 0.2, 5.0, 5.0, 4.0, None),
        ("F", "supplier", "A", 2, 2, 4.55, 4.55, None, None, 2.1, 5.0),
    ]


def test_sample_comparison_has_consistent_job_totals_per_formation(spark, sample_dir):
    comparisons = queries.compare_recipes_by_production(spark, sample_dir).collect()
    job_totals = {(row.formation, row.jobs + row.other_jobs) for row in comparisons}
    assert len(job_totals) == len(dict(job_totals)) > 0


def test_concentration_audit_sums_without_precision_loss(spark):
    entries = {
        "under": ["98.99999999999999"],
        "over": ["101.00000000000001"],
        "barely under": ["89", "9.999999999999998"],
        "barely positive": ["1.00000000000001", "-1"],
        "zero": ["1.00000000000006", "-0.50000000000003", "-0.50000000000003"],
        "on the limit": ["98.99999999999999", "0.00000000000001"],
    }
    rows = [
        make_disclosure_row(product=name, percent=pct)
        for name, percents in entries.items()
        for pct in percents
    ]
    violations_df = audits.find_concentration_violations(clean(spark, rows))
    assert collect_sorted_rows(
        violations_df, PRODUCT, "concentration_sum", "problem"
    ) == [
        ("barely positive", 1e-14, "UNDER"),
        ("barely under", 99.0, "UNDER"),
        ("over", 101.00000000000001, "OVER"),
        ("under", 98.99999999999999, "UNDER"),
        ("zero", 0.0, "NOT_POSITIVE"),
    ]
    zero_sum_df = with_amounts(clean(spark, rows)).filter(f"{PRODUCT} = 'zero'")
    assert collect_sorted_rows(zero_sum_df, "normalized_concentration") == [(0.0,)] * 3


def test_detects_conflicts_in_depth_stages_dates_and_job_water_volume(spark):
    base_fields = {"depth": "1000", "number_of_stages": "5"}
    rows = [
        make_disclosure_row(water="0", **base_fields),
        make_disclosure_row(water="70", **base_fields),
        make_disclosure_row(water="0"),
    ]
    rows += [
        make_disclosure_row(
            depth="1200",
            number_of_stages="6",
            water="80",
            start=format_timestamp("2020-05-09"),
        )
    ]
    rows += [make_disclosure_row(well="2", water="0")]
    rows += [
        make_disclosure_row(
            well="2", water="70", end_date=format_timestamp("2020-05-02")
        )
    ]
    assert collect_sorted_rows(audits.find_well_conflicts(clean(spark, rows))) == [
        ("1", "max_true_vertical_depth", "1000.0", 1, 1),
        ("1", "number_of_stages", "5", 1, 1),
        ("1", "start_date", "2020-05-01", 1, 1),
        ("1", "total_water_volume", "70.0", 1, 1),
        ("2", "end_date", None, 1, 1),
    ]


def test_amounts_are_converted_to_litres_and_kilograms(spark):
    units = ["L", "m3", "kg", "Metric Tonnes", "sacks"]
    facts_df = with_amounts(
        clean(spark, [make_disclosure_row(unit=unit, quantity="2") for unit in units])
    )
    assert collect_sorted_rows(
        market.amounts_by_unit(facts_df), "unit", "fact_rows", "amount"
    ) == [
        ("kg", 2, 2002.0),
        ("litres", 2, 2002.0),
        ("unknown", 1, 2.0),
    ]


def test_fluid_share_falls_back_to_estimate_only_when_carrier_is_present(
    spark, tmp_path
):
    rows = [
        make_disclosure_row(
            kind="Carrier Fluid", product=None, cas="water", unit="m3", quantity="0.75"
        ),
        make_disclosure_row(quantity="250", concentration_hff="20"),
        make_disclosure_row(well="2"),
    ]
    shares_df = queries.whole_fluid_composition(
        spark, write_tables(tmp_path, disclosures=rows)
    )
    assert collect_sorted_rows(
        shares_df, "first_row_no", "mass_kg", "estimated_pct", "fluid_pct", "basis"
    ) == [
        (1, 750.0, 75.0, 75.0, "ESTIMATED"),
        (2, 250.0, 25.0, 20.0, "REPORTED"),
        (3, 100.0, None, None, None),
    ]
