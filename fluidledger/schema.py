"""Central definitions of the export format and all table schemas.

Readers, the monitor and the pipeline stages all take column names and types from here, so a source
schema change only requires editing this file.
"""

from __future__ import annotations

from collections.abc import Iterable

# Maps export header titles, in file order, to column names.
TITLES = {
    "Well Licence Number": "well_licence_number",
    "Last Submission Date": "last_submission_date",
    "Licensee": "licensee",
    "Field Centre": "field_centre",
    "UWI": "uwi",
    "Well Name": "well_name",
    "Number of Stages": "number_of_stages",
    "Bottom Hole Latitude": "bottom_hole_latitude",
    "Bottom Hole Longitude": "bottom_hole_longitude",
    "Production Fluid Type": "production_fluid_type",
    "Max True Vertical Depth": "max_true_vertical_depth",
    "Total Water Volume": "total_water_volume",
    "Start Date": "start_date",
    "End Date": "end_date",
    "Component Type": "component_type",
    "Component Trade Name": "component_trade_name",
    "Component Quantity UOM": "component_quantity_uom",
    "Total Component Volume or Weight": "total_component_volume_weight",
    "Component Supplier Name": "component_supplier_name",
    "Additive Purpose": "additive_purpose",
    "Ingredient Name": "ingredient_name",
    "CAS # HMIRC #": "cas_hmirc",
    "Concentration Component": "concentration_component",
    "Concentration HFF": "concentration_hff",
}
FIELDS = tuple(TITLES.values())

# Expected export layout: delimiter, header position and preamble markers.
DELIMITER = "|"
HEADER_LINE = 7
HEADER_MARKER = "Well Licence Number"
LAST_HEADER_LINE = 20
PREAMBLE_MARKERS = ("Well Registry Office", "Disclaimer", "Chemical and Water Use")

# Case-sensitive tokens that filers and spreadsheets use for missing values.
NULL_TOKENS = (
    "NULL",
    "null",
    "Null",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Placeholder CAS values for undisclosed chemicals.
UNDISCLOSED_CAS = ("Trade Secret", "trade secret", "Not Available", "not available")
TRADE_SECRET = "Trade Secret"

# Component types with special handling, and the flag for suppliers missing from the supplier map.
CARRIER_FLUID = "Carrier Fluid"
ADDITIVE = "Additive"
UNMATCHED = "UNMATCHED"

# Short names for frequently used columns.
WELL = "well_licence_number"
CAS = "cas_hmirc"
PRODUCT = "component_trade_name"
UNIT = "component_quantity_uom"
PURPOSE = "additive_purpose"
RAW_SUPPLIER = "component_supplier_name"
SUPPLIER = "component_supplier_name_clean"
OPERATOR = "licensee_clean"
CENTRE = "field_centre"
FORMATION = "geological_pool_name"
YEAR = "start_year"
DEPTH = "max_true_vertical_depth"
WATER = "total_water_volume"
QUANTITY = "total_component_volume_weight"
CONCENTRATION = "concentration_component"
AMOUNT = "normalized_pumped_amount"

# A job is one treatment of a well; a product entry is one product, in one unit, in one job.
JOB_KEYS = (WELL, "start_date")
PRODUCT_ENTRY_KEYS = (*JOB_KEYS, PRODUCT, UNIT)

DATE_FIELDS = ("last_submission_date", "start_date", "end_date")
DOUBLE_FIELDS = (
    "bottom_hole_latitude",
    "bottom_hole_longitude",
    DEPTH,
    WATER,
    QUANTITY,
    CONCENTRATION,
    "concentration_hff",
)
INTEGER_FIELDS = ("number_of_stages",)
UPPER_CASE_FIELDS = ("licensee", RAW_SUPPLIER)

# Columns added by each preparation step.
SUPPLIER_COLUMNS = (SUPPLIER, "supplier_flag")
CARRIER_COLUMNS = (
    "carrier_fluid_supplier_inferred",
    "carrier_fluid_supplier_confidence",
)
AMOUNT_COLUMNS = ("pumped_amount", "normalized_concentration", AMOUNT)
POOL_COLUMNS = ("field_name", "production_pool_name", FORMATION)

CLEAN_COLUMNS = ("row_no", *FIELDS, YEAR, "start_month")
INGESTED_COLUMNS = (
    *CLEAN_COLUMNS,
    *SUPPLIER_COLUMNS,
    "ingredient_name_clean",
    *CARRIER_COLUMNS,
)
NORMALIZED_COLUMNS = (*INGESTED_COLUMNS, *AMOUNT_COLUMNS)
ENRICHED_COLUMNS = (*NORMALIZED_COLUMNS, *POOL_COLUMNS, OPERATOR)

FACT_COLUMNS = (
    "row_no",
    WELL,
    CAS,
    SUPPLIER,
    PURPOSE,
    "component_type",
    PRODUCT,
    UNIT,
    QUANTITY,
    *CARRIER_COLUMNS,
    CONCENTRATION,
    "concentration_hff",
    "normalized_concentration",
    "pumped_amount",
    AMOUNT,
    "supplier_flag",
)
WELL_COLUMNS = (
    WELL,
    "uwi",
    "well_name",
    "licensee",
    OPERATOR,
    CENTRE,
    "production_fluid_type",
    "number_of_stages",
    "bottom_hole_latitude",
    "bottom_hole_longitude",
    DEPTH,
    WATER,
    "start_date",
    "end_date",
    YEAR,
    "start_month",
    *POOL_COLUMNS,
)
STAR_TABLES = {
    "fact_ingredients": FACT_COLUMNS,
    "dim_well": WELL_COLUMNS,
    "dim_ingredient": (
        CAS,
        "ingredient_name_clean",
        "ingredient_name",
        "ingredient_name_display",
    ),
    "dim_supplier": ("supplier_name", "supplier_id"),
    "dim_additive_purpose": (PURPOSE, "purpose_id"),
}

_COLUMN_TYPES = {
    **dict.fromkeys(("row_no", "supplier_id", "purpose_id"), "bigint"),
    **dict.fromkeys((*INTEGER_FIELDS, YEAR, "start_month"), "int"),
    **dict.fromkeys((*DOUBLE_FIELDS, *AMOUNT_COLUMNS), "double"),
    **dict.fromkeys((*DATE_FIELDS, "delivered_on"), "date"),
}


def build_schema_ddl(columns: Iterable[str]) -> str:
    """Build the DDL for prepared columns. Keys are strings so readers don't infer numeric types."""
    return ", ".join(
        f"{column} {_COLUMN_TYPES.get(column, 'string')}" for column in columns
    )


# Columns whose null rates are monitored.
CRITICAL_FIELDS = (WELL, "licensee", "component_type", "ingredient_name", CONCENTRATION)

_RAW_FIELDS_DDL = ", ".join(f"{field} string" for field in FIELDS)
_NULL_RATES_DDL = ", ".join(f"{field}: double" for field in CRITICAL_FIELDS)

# Schemas of the raw tables, before cleaning. `row_no` gives a row's order in its source file.
RAW_TABLE_SCHEMAS = {
    "disclosures": f"row_no bigint, {_RAW_FIELDS_DDL}",
    "disclosure_updates": f"row_no bigint, delivered_on date, {_RAW_FIELDS_DDL}",
    "export_lines": "file_id bigint, line_no bigint, line string",
    "well_list": "row_no bigint, line string",
    "licence_list": "row_no bigint, licence_number string, company_name string",
    "field_pools": (
        "row_no bigint, field_code string, field_name string, pool_code string, "
        "production_pool_name string, geological_pool_name string"
    ),
    "supplier_map": "row_no bigint, variant string, canonical string",
    "well_production": f"row_no bigint, {WELL} string, month date, oil_m3 double, gas_e3m3 double",
    "monitor_baselines": (
        "baseline_no bigint, checked_at timestamp_ntz, source_file string, file_hash string, "
        "header_row int, column_titles array<string>, row_count bigint, "
        f"null_rates struct<{_NULL_RATES_DDL}>"
    ),
}
