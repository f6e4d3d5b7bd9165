"""Compute pumped amounts and normalize concentrations to 100 percent within each product entry.

Filers report the upper end of each ingredient's range, so a product's concentrations often sum
to more than 100, and amounts computed from them overstate what was pumped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from fluidledger.functions.arithmetic import exact, exact_sum, round_half_even
from fluidledger.functions.filed_numbers import (
    filed_sum,
    parts_to_double,
    parts_of,
    sum_parts,
)
from fluidledger.operators.grouping import repartition_by_key, plan_shuffle
from fluidledger.operators.joins import join_lookup, collect_salt_mask
from fluidledger.schema import (
    AMOUNT,
    CONCENTRATION,
    PRODUCT_ENTRY_KEYS,
    QUANTITY,
    WATER,
    WELL,
)

_AMOUNT_DECIMALS = 6


def pumped_amount() -> Column:
    """Return the ingredient's share of the product quantity, using its reported concentration."""
    return round_half_even(col(QUANTITY) * (col(CONCENTRATION) / 100), _AMOUNT_DECIMALS)


@cache
def exact_volume() -> Column:
    """Return an aggregate for total volume, the exact sum of the normalized amounts."""
    return exact_sum(exact(col(AMOUNT)))


def job_water() -> Column:
    """Return an aggregate for a job's water volume in m3, null if no value is positive.

    The value is repeated on carrier rows and zero elsewhere, so a sum would overstate it.
    """
    max_water = F.max(WATER)
    return when(max_water > 0, max_water)


def with_amounts(
    rows: DataFrame,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    hot: bool | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add `pumped_amount`, `normalized_concentration` and `normalized_pumped_amount`.

    If an entry's concentrations have no positive sum, all of its rows are normalized to 0.
    Units aren't converted. `rows` must be clean, unless `finish` cleans them, in which case only
    the licence key must already be normalized.

    Without skew, a single shuffle by well into `tasks` partitions is reused for the sums and all
    later per-well steps. If any well is a `hot` key, the sums are aggregated separately and added
    with a salted join. If `hot` is None, the wells are checked for skew first.
    """
    finish = finish or (lambda df: df)
    if hot is None:
        hot, tasks = plan_shuffle(rows, WELL)
    if hot:
        rows = finish(rows)
        entry_sums = rows.groupBy(*PRODUCT_ENTRY_KEYS).agg(
            filed_sum(CONCENTRATION).alias("_sum"), collect_salt_mask()
        )
        summed_df = join_lookup(rows, entry_sums, PRODUCT_ENTRY_KEYS)
    else:
        part_sums = sum_parts(
            parts_of(CONCENTRATION), over=Window.partitionBy(*PRODUCT_ENTRY_KEYS)
        )
        windowed_df = finish(repartition_by_key(rows, WELL, tasks)).withColumn(
            "_sum", part_sums
        )
        summed_df = windowed_df.withColumn("_sum", _joined_sum())
    return summed_df.withColumns(_amount_expressions()).drop("_sum")


@cache
def _joined_sum() -> Column:
    return parts_to_double(col("_sum"))


@cache
def _amount_expressions() -> dict[str, Column]:
    total = col("_sum")
    rescaled = round_half_even(try_divide(CONCENTRATION, total) * 100, _AMOUNT_DECIMALS)
    normalized_pct = when(total > 0, rescaled).otherwise(0.0)
    return {
        "pumped_amount": pumped_amount(),
        "normalized_concentration": normalized_pct,
        AMOUNT: round_half_even(normalized_pct / 100 * col(QUANTITY), _AMOUNT_DECIMALS),
    }
