"""The four lookup tables, each deduplicated on its join key to prevent join fan-out."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    max_by,
    regexp_replace,
    replace,
    size,
    split,
    upper,
)

from fluidledger.functions.parsing import parse_whole_number
from fluidledger.functions.text import null_if_missing, strip
from fluidledger.operators.grouping import first_per_key
from fluidledger.operators.joins import Lookup, build_lookup
from fluidledger.operators.projection import project_with_barrier
from fluidledger.schema import OPERATOR, POOL_COLUMNS, WELL
from fluidledger.session import run_concurrently
from fluidledger.sources import filesystem
from fluidledger.sources.tables import read_lookup, read_supplier_map, table_path

POOL_CODES = ("field_code", "pool_code")

# Maximum number of fields in a well register line, and the indexes of the fields used.
_REGISTER_FIELD_COUNT = 8
_UWI_FIELD = 0
_FIELD_CODE_FIELD = 4
_POOL_CODE_FIELD = 5


def normalize_supplier_name(name: Column) -> Column:
    """Trim and upper-case a supplier name for matching against the map; null if missing."""
    return upper(null_if_missing(strip(name)))


def get_active_supplier_entries(supplier_map: DataFrame) -> DataFrame:
    """Return the active supplier map entries, with one `canonical` per `variant`.

    The latest entry for a variant takes precedence. If its `canonical` is null, the variant is
    removed.
    """
    entries = supplier_map.select(
        "row_no",
        *(
            normalize_supplier_name(col(name)).alias(name)
            for name in ("variant", "canonical")
        ),
    )
    latest_canonical = max_by("canonical", "row_no").alias("canonical")
    return entries.groupBy("variant").agg(latest_canonical).dropna()


def well_codes(well_list: DataFrame) -> DataFrame:
    """Return the field and pool codes from the first valid register line for each UWI."""
    fields = col("fields")
    lines = well_list.select("row_no", split("line", "\t").alias("fields"))
    parsed_df = lines.select(
        "row_no",
        (size(fields) <= _REGISTER_FIELD_COUNT).alias("fits"),
        null_if_missing(get(fields, _UWI_FIELD)).alias("uwi_display"),
        parse_whole_number(get(fields, _FIELD_CODE_FIELD)).alias("field_code"),
        parse_whole_number(get(fields, _POOL_CODE_FIELD)).alias("pool_code"),
    )
    valid_df = project_with_barrier(parsed_df).filter(
        "fits AND uwi_display IS NOT NULL AND field_code > 0"
    )
    return first_per_key(valid_df.drop("fits"), ["uwi_display"]).drop("row_no")


def pool_names(field_pools: DataFrame) -> DataFrame:
    """Return the field, pool and formation names from the first row for each code pair."""
    names = [null_if_missing(col(name)).alias(name) for name in POOL_COLUMNS]
    codes = [parse_whole_number(col(code)).alias(code) for code in POOL_CODES]
    pools = project_with_barrier(field_pools.select("row_no", *codes, *names))
    return first_per_key(pools.dropna(subset=POOL_CODES), POOL_CODES).drop("row_no")


def licence_holders(licence_list: DataFrame) -> DataFrame:
    """Return the operator from each licence's first row, without the parenthesized company code."""
    licence_number = col("licence_number")
    join_key = regexp_replace(strip(replace(licence_number, lit("W "))), "^0+", "")
    valid_df = licence_list.filter(null_if_missing(strip(licence_number)).isNotNull())
    deduplicated_df = first_per_key(
        valid_df.select("row_no", join_key.alias(WELL), "company_name"), [WELL]
    )
    operators = deduplicated_df.select(
        WELL, regexp_replace("company_name", r"\([^)]*+\)", "").alias(OPERATOR)
    )
    return operators.withColumn(OPERATOR, null_if_missing(strip(col(OPERATOR))))


@dataclass(frozen=True)
class LookupPaths:
    """Paths to the lookups, either Parquet tables or files in their original published format."""

    well_list: str
    field_pools: str
    licence_list: str
    supplier_map: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str) -> LookupPaths:
        """Return the paths of the lookup tables in `data_dir`."""
        names = ("well_list", "field_pools", "licence_list", "supplier_map")
        return cls(*(table_path(data_dir, name) for name in names))


class Lookups:
    """The lookup tables for one run, each lazily loaded, parsed and sized on first access."""

    def __init__(self, spark: SparkSession, paths: LookupPaths) -> None:
        self.spark = spark
        self.paths = paths

    @cached_property
    def suppliers(self) -> Lookup:
        """See `get_active_supplier_entries`."""
        return load_supplier_entries(self.spark, self.paths.supplier_map)

    @cached_property
    def codes(self) -> Lookup:
        """See `well_codes`."""
        return self._load("well_list", well_codes)

    @cached_property
    def pools(self) -> Lookup:
        """See `pool_names`."""
        return self._load("field_pools", pool_names)

    @cached_property
    def holders(self) -> Lookup:
        """See `licence_holders`."""
        return self._load("licence_list", licence_holders)

    def open_all(self) -> Lookups:
        """Eagerly load all four lookups concurrently."""
        names = ("suppliers", "codes", "pools", "holders")
        run_concurrently(self.spark, *(partial(getattr, self, name) for name in names))
        return self

    def _load(self, name: str, parse: Callable[[DataFrame], DataFrame]) -> Lookup:
        path = getattr(self.paths, name)
        parsed_df = parse(read_lookup(self.spark, name, path))
        return build_lookup(parsed_df, filesystem.size_in_bytes(self.spark, path))


def load_supplier_entries(spark: SparkSession, path: str | None) -> Lookup:
    """Load the active entries of the supplier map at `path`; empty if there is no map."""
    entries = get_active_supplier_entries(read_supplier_map(spark, path))
    return build_lookup(entries, filesystem.size_in_bytes(spark, path) if path else 0)
