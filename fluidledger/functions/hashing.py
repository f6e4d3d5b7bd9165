"""Hashes for comparing rows and entire files without shuffling their contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, sha2, struct, xxhash64


def wide_hash(*values: Column) -> Column:
    """Return a 128-bit hash of non-null values, as a struct of two independently seeded hashes."""
    return struct(
        xxhash64(lit(1), *values).alias("high"), xxhash64(lit(2), *values).alias("low")
    )


def multiset_digest(row_hash: Column) -> Column:
    """Aggregate `wide_hash` values into a hex digest that reflects the values and their counts.

    The digest is built from sums, so it is independent of partitioning and row order.
    """
    sums = [F.sum(row_hash[field].cast("decimal(28,0)")) for field in ("high", "low")]
    return sha2(concat_ws(":", count("*"), *sums), 256)
