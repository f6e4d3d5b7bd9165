"""Naive Bayes over sparse features. The model is a DataFrame of counts, so it has no size limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    struct,
    when,
)

from fluidledger.operators.grouping import (
    most_frequent,
    repartition_by_key,
    estimate_num_partitions,
)
from fluidledger.operators.joins import build_lookup, join_lookup
from fluidledger.sources.scratch import materialize

_PARTITION_EXPR = "xxhash64(example)"

# Number of evidence rows that use about as much memory as one disclosure row.
_EVIDENCE_PER_ROW = 2


def classify(
    examples_df: DataFrame, features_df: DataFrame, damping: float
) -> DataFrame:
    """Fit on the 'train' split and add `predicted` and `confidence` to every example.

    `examples_df` has a unique `example` key, `split` and `label`. `features_df` has the same
    columns, with one row per distinct feature (`clue`) of each example. Each feature's label
    distribution is smoothed toward the prior with a total pseudocount of one. Features are
    correlated, so their evidence is scaled by `damping`, between 0 and 1. Examples with no
    features seen in training fall back to the most frequent label.
    """
    is_train = col("split") == "train"
    label_counts = build_lookup(
        examples_df.filter(is_train).groupBy("label").agg(count("*").alias("examples"))
    )
    prior = col("examples") / label_counts.table.agg(F.sum("examples")).scalar()
    feature_counts_df = materialize(
        features_df.groupBy(
            "clue", "split", when(is_train, col("label")).alias("label")
        ).count()
    )
    train_counts_df = feature_counts_df.filter(is_train).drop("split")
    model_df = join_lookup(
        train_counts_df, label_counts, ["label"], "inner", "xxhash64(clue)"
    ).select(
        "clue",
        "label",
        log(prior).alias("log_prior"),
        # Decimal sums are order-independent, so near-ties resolve deterministically across runs.
        (log1p(col("count") / prior) * damping).cast("decimal(8,5)").alias("evidence"),
    )
    # Repartition before the join fans out rows by label, to shuffle less data.
    partitioned_df = repartition_by_key(
        features_df.select("example", "clue"),
        "example",
        _estimate_scoring_tasks(feature_counts_df),
    )
    scores_df = (
        join_lookup(partitioned_df, model_df, ["clue"], "inner", _PARTITION_EXPR)
        .groupBy("example", "label")
        .agg((F.sum("evidence") + F.max("log_prior")).alias("score"))
    )
    odds = exp(col("score") - F.max("score").over(Window.partitionBy("example")))
    predictions_df = (
        scores_df.withColumn("odds", odds)
        .groupBy("example")
        .agg(
            most_frequent("label", "score").alias("predicted"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    fallback = label_counts.table.agg(
        struct(
            most_frequent("label", "examples").alias("predicted"),
            coalesce(F.max("examples") / F.sum("examples"), lit(0.0)).alias(
                "confidence"
            ),
        )
    ).scalar()
    return examples_df.join(predictions_df, "example", "left").withColumns(
        {name: coalesce(name, fallback[name]) for name in ("predicted", "confidence")}
    )


def _estimate_scoring_tasks(feature_counts_df: DataFrame) -> int | None:
    """Estimate the number of scoring tasks from the size of the join output.

    Each feature occurrence yields one evidence row per label seen with that feature in training.
    """
    evidence_count = F.sum("count") * count_if(col("split") == "train")
    [total] = (
        feature_counts_df.groupBy("clue")
        .agg(evidence_count.alias("pieces"))
        .agg(F.sum("pieces"))
        .first()
    )
    return estimate_num_partitions(
        feature_counts_df.sparkSession, (total or 0) // _EVIDENCE_PER_ROW
    )
