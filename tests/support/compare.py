"""Helpers for comparing Spark results with SQL specs evaluated in DuckDB."""

from __future__ import annotations

from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame

from fluidledger.schema import RAW_TABLE_SCHEMAS
from fluidledger.specs import read_spec, resolve_spec_dependencies


class SqlOracle:
    """Evaluate SQL specs against one data directory, materializing each spec once."""

    def __init__(self, data_dir: str) -> None:
        self._db = duckdb.connect()
        self._computed: set[str] = set()
        for name in RAW_TABLE_SCHEMAS:
            self._db.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")

    def select(self, sql: str, *spec_names: str) -> tuple[list[str], list[tuple]]:
        """Run a query against the named specs and return its column names and rows."""
        self._compute(*spec_names)
        cursor = self._db.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()

    def result(self, name: str) -> tuple[list[str], list[tuple]]:
        """Return the column names and rows of one spec."""
        return self.select(f"FROM {name}", name)

    def substitute(self, name: str, sql: str, *spec_names: str) -> None:
        """Replace a table with the result of `sql` for all subsequent evaluations."""
        self._compute(*spec_names)
        self._db.execute(f"CREATE OR REPLACE TABLE {name} AS {sql}")
        self._computed = {spec for spec in self._computed if spec in spec_names} | {
            name
        }

    def use_merged_rows(self) -> None:
        """Replace the clean rows with the latest submissions, renumbered with base rows first."""
        renumber_sql = """
            SELECT * EXCLUDE (row_no), row_no AS own_row_no,
                   row_number() OVER (ORDER BY origin, row_no) AS row_no
            FROM merge_resubmissions"""
        self.substitute("clean_disclosure_rows", renumber_sql, "merge_resubmissions")

    def _compute(self, *spec_names: str) -> None:
        for name in spec_names:
            for spec in (*resolve_spec_dependencies(name), name):
                if spec not in self._computed:
                    self._db.execute(
                        f"CREATE OR REPLACE TABLE {spec} AS\n{read_spec(spec)}"
                    )
                    self._computed.add(spec)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, with no floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == expected_row, f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
