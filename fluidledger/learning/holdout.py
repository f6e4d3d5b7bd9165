"""Train/test splitting by well, and holdout evaluation shared by all models."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, isnull, lit, right, when

from fluidledger.schema import WELL
from fluidledger.sources.scratch import materialize_measured

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictions:
    """Predictions for all examples, and the model's evaluation metrics on the test wells."""

    rows: DataFrame
    scores: dict[str, float | None]


def assign_split(label_col: str) -> Column:
    """Assign 'unknown' if the label is null, 'test' if the licence ends in 0 or 5, else 'train'.

    Splitting by well prevents a well's near-duplicate rows from leaking between train and test.
    """
    is_test = right(WELL, lit(1)).isin("0", "5")
    return when(isnull(label_col), "unknown").when(is_test, "test").otherwise("train")


def held_out_mean(value: Column) -> Column:
    """Return an aggregate for the mean of `value` over the test split, null if it is empty."""
    return avg(when(col("split") == "test", value.cast("double")))


def evaluate_predictions(
    model_name: str, rows: DataFrame, **metric_exprs: Column
) -> Predictions:
    """Materialize the predictions, computing their metrics in the same pass, and log the result."""
    test_count = count_if(col("split") == "test")
    materialized_df, metrics = materialize_measured(
        rows, test_examples=test_count, **metric_exprs
    )
    log.info("%s: %s", model_name, metrics)
    return Predictions(materialized_df, metrics)
