"""Detection of duplicate downloads and of changes between consecutive downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, isnotnull, lit, when

from fluidledger.functions.hashing import multiset_digest, wide_hash
from fluidledger.functions.parsing import licence_key
from fluidledger.monitor.profile import profile_layouts
from fluidledger.operators.joins import join_lookup
from fluidledger.operators.ranking import with_row_number
from fluidledger.schema import FIELDS, WELL
from fluidledger.sources.exports import Exports
from fluidledger.sources.scratch import materialize


def repeats(exports: Exports) -> DataFrame:
    """Identify duplicate downloads.

    For each file, returns the first file with identical lines (`same_file_as`) and the first with
    the same rows in any order (`same_rows_as`).
    """
    fingerprint = multiset_digest(_row_hash()).alias("fingerprint")
    fingerprints_df = exports.rows().groupBy("file_id").agg(fingerprint)

    def get_first_file_id(hash_col: str) -> Column:
        return when(
            isnotnull(hash_col), F.min("file_id").over(Window.partitionBy(hash_col))
        )

    return (
        profile_layouts(exports.lines)
        .join(fingerprints_df, "file_id", "left")
        .select(
            "file_id",
            get_first_file_id("file_hash").alias("same_file_as"),
            get_first_file_id("fingerprint").alias("same_rows_as"),
            "fingerprint",
        )
    )


def find_changed_wells(exports: Exports) -> DataFrame:
    """Return the wells whose rows differ between consecutive files, skipping files with no rows.

    Rows are compared by hash. Each row counts +1 in its own file's comparison and -1 in the next
    file's, so rows present in both files cancel out.
    """
    rows = materialize(
        exports.rows().select(
            "file_id",
            "line_no",
            licence_key(col(WELL)).alias(WELL),
            _row_hash().alias("hash"),
        )
    )
    signed_df = join_lookup(
        rows, _build_comparison_pairs(rows), ["file_id"], "inner", place="line_no"
    )
    group_keys = ("newer", "older", WELL)
    net_counts_df = signed_df.groupBy(*group_keys, "hash").agg(
        F.sum("sign").alias("surplus"),
        bool_or(col("sign") > 0).alias("in_newer"),
        bool_or(col("sign") < 0).alias("in_older"),
    )
    change_type = when(~bool_or("in_older"), "NEW").when(
        ~bool_or("in_newer"), "REMOVED"
    )
    wells_df = net_counts_df.groupBy(*group_keys).agg(
        change_type.otherwise("CHANGED").alias("change"),
        F.sum(greatest("surplus", lit(0))).alias("rows_added"),
        F.sum(greatest(-col("surplus"), lit(0))).alias("rows_removed"),
    )
    return wells_df.filter("rows_added + rows_removed > 0").select(
        col("newer").alias("file_id"),
        WELL,
        col("older").alias("previous_file_id"),
        "change",
        "rows_added",
        "rows_removed",
    )


def _build_comparison_pairs(rows: DataFrame) -> DataFrame:
    """Map each file to the (newer, older) pairs it belongs to, with its `sign` in each pair."""
    files_df = with_row_number(rows.select("file_id").distinct(), "turn", ["file_id"])
    pairs_df = files_df.toDF("newer", "turn").join(
        files_df.select(col("file_id").alias("older"), (col("turn") + 1).alias("turn")),
        "turn",
    )
    return pairs_df.selectExpr(
        "newer", "older", "stack(2, newer, 1, older, -1) AS (file_id, sign)"
    )


def _row_hash() -> Column:
    """Hash a row's fields. Empty fields are read as null, so '' is a safe null placeholder."""
    return wide_hash(*(coalesce(field, lit("")) for field in FIELDS))
