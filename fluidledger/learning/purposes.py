"""Predict missing additive purposes from product names and ingredients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    when,
)

from fluidledger.learning.classifier import classify
from fluidledger.learning.holdout import (
    Predictions,
    held_out_mean,
    evaluate_predictions,
    assign_split,
)
from fluidledger.operators.grouping import (
    vote_sort_key,
    most_frequent,
    repartition_by_key,
    plan_shuffle,
)
from fluidledger.operators.joins import Lookup, build_lookup, join_lookup
from fluidledger.operators.projection import project_with_barrier
from fluidledger.preparation.ingredients import is_disclosed
from fluidledger.schema import ADDITIVE, CAS, JOB_KEYS, PRODUCT, PURPOSE, WELL
from fluidledger.sources.scratch import materialize

_USAGE_KEY = (*JOB_KEYS, PRODUCT)
_DAMPING = 1.0


def predict_purposes(clean_df: DataFrame) -> Predictions:
    """Return the reported `purpose` and a `predicted_purpose` per job and additive product."""
    ingredient = when(is_disclosed(), col(CAS)).otherwise(lower("ingredient_name"))
    additives_df = materialize(
        project_with_barrier(
            clean_df,
            "row_no",
            *_USAGE_KEY,
            PURPOSE,
            "component_type",
            CAS,
            "ingredient_name",
        )
        .filter((col("component_type") == ADDITIVE) & isnotnull(PRODUCT))
        .select("row_no", *_USAGE_KEY, PURPOSE, ingredient.alias("ingredient"))
    )
    usage_lookup = build_lookup(
        additives_df.groupBy(*_USAGE_KEY, PURPOSE)
        .agg(count("*").alias("votes"), F.min("row_no").alias("row_no"))
        .groupBy(*_USAGE_KEY)
        .agg(
            F.min("row_no").alias("example"),
            most_frequent(PURPOSE, "votes").alias("label"),
        )
        .withColumn("split", assign_split("label"))
    )
    feature_array = array(
        concat(lit("ingredient "), "ingredient"), concat(lit("name "), lower(PRODUCT))
    )
    features_df = materialize(
        _with_examples(additives_df, usage_lookup)
        .select(WELL, "example", "split", "label", explode(feature_array).alias("clue"))
        .dropna(subset=["clue"])
        .distinct()
        .drop(WELL)
    )
    predictions_df = classify(usage_lookup.table, features_df, _DAMPING).select(
        col("example").alias("first_row_no"),
        *_USAGE_KEY,
        "split",
        col("label").alias("purpose"),
        col("predicted").alias("predicted_purpose"),
    )
    is_correct = col("predicted_purpose") == col("purpose")
    return evaluate_predictions(
        "purpose model", predictions_df, accuracy=held_out_mean(is_correct)
    )


def _with_examples(rows: DataFrame, usage_lookup: Lookup) -> DataFrame:
    """Add the `example`, `split` and `label` columns for each row's job and product.

    Unless the data is skewed by well, a single shuffle by well is shared by these window
    functions and the downstream feature deduplication.
    """
    is_skewed, num_partitions = plan_shuffle(rows, WELL)
    if is_skewed:
        return join_lookup(rows, usage_lookup, _USAGE_KEY, "inner")
    usage_window = Window.partitionBy(*_USAGE_KEY)
    top_purpose = F.min(vote_sort_key(col(PURPOSE), col("votes"))).over(usage_window)
    return (
        repartition_by_key(rows, WELL, num_partitions)
        .withColumn("votes", count("*").over(Window.partitionBy(*_USAGE_KEY, PURPOSE)))
        .withColumns(
            {
                "example": F.min("row_no").over(usage_window),
                "label": top_purpose["value"],
            }
        )
        .withColumn("split", assign_split("label"))
    )
