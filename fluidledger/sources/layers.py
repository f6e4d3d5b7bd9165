"""Merge-on-read tables that support upserting groups of rows without a full rewrite.

Changes are spread across all years and wells, so in-place updates would rewrite every file each
time. Instead, each table has a large base layer and a delta layer of recent groups that override
it. An upsert rewrites only the delta layer, until it is large enough to compact into the base.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fluidledger.operators.joins import join_lookup
from fluidledger.sources.store import TableStore

# Compact the delta layer once its size exceeds this fraction of the base layer's size.
COMPACTION_THRESHOLD = 0.25


def merge_layers(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `updates_df`, plus the rows of `existing_df` whose keys weren't updated."""
    salt_expr = (
        "row_no" if "row_no" in existing_df.columns else f"xxhash64({', '.join(keys)})"
    )
    updated_keys_df = updates_df.select(*keys).distinct()
    return join_lookup(
        existing_df, updated_keys_df, keys, "left_anti", salt_expr
    ).unionByName(updates_df)


def read_layered(
    store: TableStore,
    table_name: str,
    keys: Sequence[str],
    prune: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Read a table's current rows. `prune` selects columns or whole groups from each layer first."""
    base_df = prune(store.read(table_name))
    if not store.has(_recent(table_name)):
        return base_df
    return merge_layers(base_df, prune(store.read(_recent(table_name))), keys)


def upsert_groups(
    store: TableStore,
    table_name: str,
    rows: DataFrame,
    keys: Sequence[str],
    compaction_threshold: float = COMPACTION_THRESHOLD,
) -> None:
    """Upsert materialized rows, replacing whole groups with matching keys. Does not commit."""
    delta_name = _recent(table_name)
    store.write(
        delta_name,
        (
            merge_layers(store.read(delta_name), rows, keys)
            if store.has(delta_name)
            else rows
        ),
    )
    if store.size_in_bytes(delta_name) > compaction_threshold * store.size_in_bytes(
        table_name
    ):
        store.write(table_name, read_layered(store, table_name, keys))
        store.leave_out(delta_name)


def replace_all(store: TableStore, table_name: str, rows: DataFrame) -> None:
    """Overwrite the base layer with `rows` and drop any delta layer. Does not commit."""
    store.write(table_name, rows)
    if store.has(_recent(table_name)):
        store.leave_out(_recent(table_name))


def _recent(table_name: str) -> str:
    return f"{table_name}_recent"
