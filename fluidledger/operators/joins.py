"""Skew-aware lookup joins, for data where a single key may account for a third of all rows.

A lookup is broadcast only if its size is known to be under the session's limit. Otherwise the join
is salted. A row's salt bucket is derived from its position in the source file, so adjacent rows
share a bucket. A typical key has contiguous rows and needs only one or two replicas of its lookup
row, while a hot key is spread across all 64 buckets. Both sides of a salted join are plain
shuffles, which adaptive query execution (AQE) requires to split a skewed partition further.

These joins are null-safe. To prevent null keys from matching, exclude them from the lookup.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, when

from fluidledger.operators.grouping import plan_shuffle_from_counts
from fluidledger.session import BROADCAST_BYTES, get_setting
from fluidledger.sources.scratch import materialize_measured

KEY_ROW_COUNT = "_key_rows"

_SALT = "_lane"
_SALT_MASK = "_lanes"
_ADJACENT_ROW_BITS = 10
_REQUIRE_ALL_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

# Skip measuring a lookup if its source file size times this factor is under the broadcast limit.
_DECOMPRESSION_FACTOR = 32


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is cheap to re-read, with statistics for join planning.

    `small` means the table can be broadcast. The other fields describe the rows it summarizes,
    where known: `hot` is whether they have a hot key, `tasks` is their target partition count, and
    `selective` means the lookup's keys cover less than half of them.
    """

    table: DataFrame
    small: bool
    hot: bool | None = None
    selective: bool = False
    tasks: int | None = None


def build_lookup(table: DataFrame | Lookup, source_bytes: int | None = None) -> Lookup:
    """Materialize a table as a Lookup, measuring its uncompressed size during the write.

    If the table was only reduced from a file of `source_bytes` and that file is small enough, it is
    marked small without being materialized. When automatic broadcast joins are disabled, no other
    table is marked small.
    """
    if isinstance(table, Lookup):
        return table
    broadcast_limit = get_setting(table.sparkSession, BROADCAST_BYTES)
    if (
        source_bytes is not None
        and source_bytes * _DECOMPRESSION_FACTOR < broadcast_limit
    ):
        return Lookup(table, small=True)
    materialized_df, metrics = materialize_measured(
        table, size=F.sum(_estimate_row_bytes(table))
    )
    return Lookup(materialized_df, _fits_broadcast(table.sparkSession, metrics["size"]))


def build_skew_aware_lookup(
    summary_df: DataFrame, condition: Column, columns: Sequence[str]
) -> Lookup:
    """Build a Lookup with skew statistics from `columns` of the summary rows matching `condition`.

    The summary must have one row for every key, with the key's row count in KEY_ROW_COUNT. Skew is
    then measured while building the lookup, which avoids another scan of the underlying rows.
    """
    projected_df = summary_df.select(*columns)
    materialized_df, metrics = materialize_measured(
        summary_df.select(*columns, KEY_ROW_COUNT, condition.alias("_kept")),
        size=F.sum(when(col("_kept"), _estimate_row_bytes(projected_df))),
        largest=F.max(KEY_ROW_COUNT),
        total=F.sum(KEY_ROW_COUNT),
        kept=F.sum(when(col("_kept"), col(KEY_ROW_COUNT))),
    )
    shuffle_plan = plan_shuffle_from_counts(
        summary_df.sparkSession, metrics["largest"], metrics["total"]
    )
    return Lookup(
        materialized_df.filter("_kept").select(*columns),
        _fits_broadcast(summary_df.sparkSession, metrics["size"]),
        shuffle_plan.hot,
        selective=2 * (metrics["kept"] or 0) < (metrics["total"] or 0),
        tasks=shuffle_plan.tasks,
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    how: str = "left",
    place: str = "row_no",
) -> DataFrame:
    """Join rows to a lookup with one or a few rows per key, using a broadcast or salted join.

    The salt is derived from `place`, an integer column or SQL expression that distinguishes rows
    within a key. The salted join rescans the join keys to find their salt buckets, unless the
    lookup already has a `collect_salt_mask` column.
    """
    lookup = build_lookup(lookup)
    if lookup.small:
        return join_null_safe(rows, broadcast(lookup.table.drop(_SALT_MASK)), keys, how)
    # Force a sort-merge join, or Spark may broadcast the lookup based on its compressed file size.
    lookup_df = lookup.table.hint("merge")
    if _SALT_MASK not in lookup_df.columns:
        lookup_df = join_null_safe(
            rows.groupBy(*keys).agg(collect_salt_mask(place)), lookup_df, keys
        )
    return join_group_summary(rows, lookup_df, keys, how, place)


def collect_salt_mask(place: str = "row_no") -> Column:
    """Aggregate a group's salt buckets into the bitmask required by `join_group_summary`."""
    return bit_or(_lane(place)).alias(_SALT_MASK)


def join_group_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    place: str = "row_no",
) -> DataFrame:
    """Join each row to its group's summary, which must include a `collect_salt_mask` column.

    This salted join replaces a window function, which would send all rows of a hot key to one task.
    """
    exploded_salts = expr(
        f"explode(if(bit_count({_SALT_MASK}) = 1, array({_SALT_MASK}), filter("
        f"transform(sequence(0, 63), bit -> shiftleft(1L, bit)), lane -> (lane & {_SALT_MASK}) != 0)))"
    )
    replicated_df = summary_df.withColumn(_SALT, exploded_salts).drop(_SALT_MASK)
    salted_df = rows.withColumn(_SALT, _lane(place))
    return join_null_safe(salted_df, replicated_df, [*keys, _SALT], how).drop(_SALT)


@contextmanager
def joining_in_place(spark: SparkSession) -> Iterator[None]:
    """Temporarily let joins skip the shuffle when rows are already partitioned by one join key.

    This can defeat salting, so use it only on data known to have no hot key.
    """
    previous_value = spark.conf.get(_REQUIRE_ALL_KEYS_CONF)
    spark.conf.set(_REQUIRE_ALL_KEYS_CONF, False)
    try:
        yield
    finally:
        spark.conf.set(_REQUIRE_ALL_KEYS_CONF, previous_value)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), expr(join_condition), how
    )
    return joined_df.drop(*right_aliases.values())


def _fits_broadcast(spark: SparkSession, size: int | None) -> bool:
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and (size or 0) < get_setting(spark, BROADCAST_BYTES)


def _lane(place: str) -> Column:
    return expr(f"shiftleft(1L, hash(shiftright({place}, {_ADJACENT_ROW_BITS})) & 63)")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's broadcast size: 16 bytes per column plus its variable-length values."""
    size_exprs = [str(16 * len(df.columns))]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(to_json({name})), 0) * 2")
    return expr(" + ".join(size_exprs))
