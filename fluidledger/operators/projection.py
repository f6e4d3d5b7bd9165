"""Keeping costly columns from being computed more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def project_with_barrier(
    rows: DataFrame, *columns: str, passing: str | None = None
) -> DataFrame:
    """These columns, or else all, in a form that later filters read instead of recomputing.

    The optimizer moves a filter towards the scan by pasting in the expressions that it tests. For
    parsed and tidied text that skips no file, and runs the same patterns several times per row. It
    leaves the output of a generator alone. The `passing` column goes by the generator, so that
    rows which are partitioned by it are still known to be.
    """
    generated = [column for column in columns or rows.columns if column != passing]
    return rows.select(*filter(None, [passing]), inline(array(struct(*generated))))
