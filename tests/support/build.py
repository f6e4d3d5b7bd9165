"""Builders for small raw test tables. All names, numbers and malformed values are synthetic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fluidledger.schema import FIELDS, RAW_TABLE_SCHEMAS, TITLES

PREAMBLE = [
    "\ufeffWell Registry Office",
    "Chemical and Water Use Summary",
    "",
    "Disclaimer: as filed.",
    "Units | vary",
    "All field centres",
    "",
]
EXPORT_FOOTER = ["", "(3 rows affected)", "", "Completion time: 2026-01-01T10:27:23"]

_COLUMN_ALIASES = {
    "well": "well_licence_number",
    "filed": "last_submission_date",
    "centre": "field_centre",
    "depth": "max_true_vertical_depth",
    "water": "total_water_volume",
    "start": "start_date",
    "kind": "component_type",
    "product": "component_trade_name",
    "unit": "component_quantity_uom",
    "quantity": "total_component_volume_weight",
    "supplier": "component_supplier_name",
    "purpose": "additive_purpose",
    "name": "ingredient_name",
    "cas": "cas_hmirc",
    "percent": "concentration_component",
}


def format_timestamp(iso_date: str) -> str:
    """Convert an ISO date to the timestamp format used in export files."""
    return f"{iso_date} 00:00:00.000"


def make_disclosure_row(**overrides: Any) -> dict[str, Any]:
    """Build a raw disclosure row for a typical additive, applying the given overrides."""
    defaults = {
        "well": "1",
        "filed": format_timestamp("2020-06-01"),
        "centre": "Askerholt",
        "start": format_timestamp("2020-05-01"),
        "kind": "Additive",
        "product": "Slick 1",
        "unit": "kg",
        "quantity": "100",
        "supplier": "Acme",
        "purpose": "Friction Reducer",
        "name": "Velmanol",
        "cas": "11-11-1",
        "percent": "100",
        "licensee": "Orvanth",
    }
    column_values = {
        _COLUMN_ALIASES.get(key, key): value
        for key, value in (defaults | overrides).items()
    }
    return dict.fromkeys(FIELDS) | column_values


def make_delivery_row(delivery_date: str, **overrides: Any) -> dict[str, Any]:
    """Build a raw disclosure row delivered on the given date."""
    return make_disclosure_row(**overrides) | {
        "delivered_on": dt.date.fromisoformat(delivery_date)
    }


def make_export_lines(
    rows: Iterable[Mapping[str, Any]],
    headers: Sequence[str] = tuple(TITLES),
    preamble: Sequence[str] = tuple(PREAMBLE),
    delimiter: str = "|",
) -> list[str]:
    """Serialize rows as the lines of an export file with the given column headers."""

    def format_field(value: str | None) -> str:
        text = value or ""
        needs_quotes = delimiter in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    columns = [TITLES.get(header.strip(), header) for header in headers]
    body = [
        delimiter.join(format_field(row.get(column)) for column in columns)
        for row in rows
    ]
    return [*preamble, delimiter.join(headers), *body, *EXPORT_FOOTER]


def make_export_line_rows(
    lines_by_file: Mapping[int, Sequence[str]],
) -> list[dict[str, Any]]:
    """Build `export_lines` rows from a mapping of file ID to lines."""
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines)
    ]


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _make_arrow_table(schema, [dict(zip(columns, row)) for row in rows])
    )


def make_raw_table(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a raw table DataFrame, assigning `row_no` in input order where it is not provided."""
    return spark.createDataFrame(_make_raw_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all raw tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLE_SCHEMAS:
        pq.write_table(
            _make_raw_arrow_table(name, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _make_raw_arrow_table(name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    return _make_arrow_table(
        RAW_TABLE_SCHEMAS[name],
        [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)],
    )


def _make_arrow_table(schema: str, rows: list[dict[str, Any]]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
