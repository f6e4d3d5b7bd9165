"""Chemical packages: the additives pumped by a formation's top suppliers and operators.

A *card* summarizes one supplier or operator in one formation, and its *recipe* lists the products.
Recipes aren't comparable across formations, so each card covers a single formation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, try_divide

from fluidledger.dashboard.filters import FilterState, FilteredView, roll_up_volumes
from fluidledger.functions.arithmetic import exact, rounded_quotient
from fluidledger.functions.filed_numbers import filed_sum
from fluidledger.operators.ranking import ranking_order, with_row_number, top_k
from fluidledger.schema import (
    DEPTH,
    FORMATION,
    OPERATOR,
    PRODUCT,
    PURPOSE,
    SUPPLIER,
    WELL,
)
from fluidledger.sources.scratch import materialize, materialize_measured
from fluidledger.star.model import Star

_CARD_KEY = ("formation", "group_kind", "name")
_CARD_METRICS = ("rank", "wells", "products", "tvd_min", "tvd_avg", "tvd_max")
_RECIPE_LINE_KEY = (PURPOSE, "product")
_RECIPE_METRICS = ("avg_per_well", "purpose_total", "position")


def cards(star: Star, state: FilterState, k: int = 10) -> DataFrame:
    """Return the top `k` suppliers and `k` operators by well count in the selected formation."""
    _require_one_formation(state)
    return _build_cards(_additive_usage(star, state, volume=False), k).select(
        *_CARD_KEY[1:], *_CARD_METRICS
    )


def recipes(star: Star, state: FilterState, k: int = 10) -> DataFrame:
    """Return each card's products by purpose, with the average amount per well."""
    _require_one_formation(state)
    return build_all_packages(star, state, k).select(
        *_CARD_KEY[1:], *_RECIPE_LINE_KEY, *_RECIPE_METRICS
    )


def build_all_packages(star: Star, state: FilterState, k: int = 10) -> DataFrame:
    """Build the cards and recipes of every formation matching `state`, in one pass over the facts.

    Averages cover all of a card's wells, not only those that used the product. Purpose totals
    sum the rounded averages, so that they match the displayed values.
    """
    usage = materialize(_additive_usage(star, state, volume=True))
    product_volumes = roll_up_volumes(
        _explode_by_card(usage).filter(isnotnull("product")),
        *_CARD_KEY,
        *_RECIPE_LINE_KEY,
    )
    avg_tenths = rounded_quotient(col("volume"), exact(col("wells").cast("double")), 10)
    recipe_lines = product_volumes.join(
        _build_cards(usage, k), list(_CARD_KEY)
    ).withColumn("tenths", avg_tenths)
    recipe_lines, metrics = materialize_measured(recipe_lines, lines=count("*"))
    purpose_key = [*_CARD_KEY, PURPOSE]
    totals = recipe_lines.groupBy(*purpose_key).agg(
        (F.sum("tenths") / 10).alias("purpose_total")
    )
    with_totals = recipe_lines.join(totals, purpose_key).withColumn(
        "avg_per_well", col("tenths") / 10
    )
    order = [desc("purpose_total"), desc("avg_per_well"), *_RECIPE_LINE_KEY]
    numbered = with_row_number(
        with_totals, "position", order, _CARD_KEY, count=metrics["lines"]
    )
    return numbered.withColumn("position", col("position").cast("int")).select(
        *_CARD_KEY, *_RECIPE_LINE_KEY, *_CARD_METRICS, *_RECIPE_METRICS
    )


def _require_one_formation(state: FilterState) -> None:
    if len(set(state.formations)) != 1:
        raise ValueError(f"pick exactly one formation, not {list(state.formations)}")


def _additive_usage(star: Star, state: FilterState, volume: bool) -> DataFrame:
    """Aggregate additive usage per well and product.

    The purpose filter is ignored because a package includes all purposes.
    """
    view = FilteredView(star, state, ignore_purposes=True)
    column_aliases = {
        FORMATION: "formation",
        SUPPLIER: "supplier",
        OPERATOR: "operator",
        PRODUCT: "product",
    }
    usage = view.per_well(
        *column_aliases, PURPOSE, DEPTH, additives=True, volume=volume
    )
    return usage.withColumnsRenamed(column_aliases).filter(isnotnull("formation"))


def _explode_by_card(usage: DataFrame) -> DataFrame:
    """Unpivot each row into a supplier row and an operator row, dropping null names."""
    value_columns = ["supplier", "operator"]
    id_columns = [column for column in usage.columns if column not in value_columns]
    return usage.unpivot(id_columns, value_columns, "group_kind", "name").filter(
        isnotnull("name")
    )


def _build_cards(usage: DataFrame, k: int) -> DataFrame:
    wells_and_products = (
        _explode_by_card(usage)
        .groupingSets(
            [[*_CARD_KEY, WELL, DEPTH], [*_CARD_KEY, "product"]],
            *_CARD_KEY,
            WELL,
            DEPTH,
            "product",
        )
        .count()
    )
    card_metrics = wells_and_products.groupBy(*_CARD_KEY).agg(
        count(WELL).alias("wells"),
        count("product").alias("products"),
        F.min(DEPTH).alias("tvd_min"),
        try_divide(filed_sum(DEPTH), count(DEPTH)).alias("tvd_avg"),
        F.max(DEPTH).alias("tvd_max"),
    )
    return top_k(card_metrics, k, ranking_order("wells", "name"), by=_CARD_KEY[:2])
