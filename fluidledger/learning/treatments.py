"""K-means clustering of jobs into treatment types by their additive purposes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnotnull,
    map_from_entries,
    size,
    sort_array,
    struct,
    when,
)

from fluidledger.learning.flags import with_multi_hot_flags
from fluidledger.operators.joins import join_lookup
from fluidledger.operators.projection import project_with_barrier
from fluidledger.operators.ranking import top_k
from fluidledger.schema import JOB_KEYS, PURPOSE
from fluidledger.session import run_concurrently
from fluidledger.sources.scratch import materialize, materialize_measured

# On noisy data about one initialization in five converges to a poor local optimum, so try
# several seeds and keep the best model.
_SEEDS = range(1, 7)
_PARTITION_EXPR = "xxhash64(recipe)"


@dataclass(frozen=True)
class TreatmentClusters:
    """Job cluster assignments, and each cluster's size (`jobs`) and mean `share` per purpose."""

    jobs: DataFrame
    clusters: DataFrame

    def describe(self, min_share: float = 0.05) -> list[dict[str, Any]]:
        """Summarize each cluster's size and its purposes with a share of at least `min_share`."""
        entry = when(col("share") >= min_share, struct(PURPOSE, F.round("share", 2)))
        shares = map_from_entries(collect_list(entry)).alias("shares")
        summary_rows = self.clusters.groupBy("cluster", "jobs").agg(shares).collect()
        return [row.asDict() for row in sorted(summary_rows)]


def cluster_jobs(clean_df: DataFrame, k: int = 5) -> TreatmentClusters:
    """Cluster jobs with additives into `k` types and compute each job's distance to its centroid.

    A job's `recipe` is its set of purposes, drawn from a small vocabulary in the source data.
    Each distinct recipe is clustered once, weighted by its job count.
    """
    jobs_df = materialize(
        project_with_barrier(clean_df, "row_no", *JOB_KEYS, PURPOSE)
        .filter(isnotnull(PURPOSE))
        .groupBy(*JOB_KEYS)
        .agg(
            F.min("row_no").alias("row_no"),
            sort_array(collect_set(PURPOSE)).alias("recipe"),
        )
    )
    recipes_df = materialize(
        _assign_clusters(jobs_df.groupBy("recipe").agg(count("*").alias("weight")), k)
    )
    recipe_purposes_df = recipes_df.withColumn(PURPOSE, explode("recipe"))
    cluster_sizes_df = recipes_df.groupBy("cluster").agg(F.sum("weight").alias("jobs"))
    clusters_df = materialize(
        recipe_purposes_df.groupBy("cluster", PURPOSE)
        .agg(F.sum("weight").alias("users"))
        .join(broadcast(cluster_sizes_df), "cluster")
        .select("cluster", "jobs", PURPOSE, (col("users") / col("jobs")).alias("share"))
    )

    # An absent purpose adds share^2 to the squared distance, and a present one adds (1 - share)^2.
    share = col("share")
    squared_norms_df = clusters_df.groupBy("cluster").agg(
        F.sum(share * share).alias("if_unused")
    )
    distances_df = (
        join_lookup(
            recipe_purposes_df,
            clusters_df,
            ["cluster", PURPOSE],
            "inner",
            _PARTITION_EXPR,
        )
        .groupBy("recipe", "cluster")
        .agg(F.sum(1 - 2 * share).alias("correction"))
        .join(broadcast(squared_norms_df), "cluster")
        .selectExpr(
            "recipe", "cluster", "sqrt(greatest(if_unused + correction, 0)) AS distance"
        )
    )
    assignments_df = join_lookup(jobs_df, distances_df, ["recipe"], "inner").select(
        col("row_no").alias("first_row_no"),
        *JOB_KEYS,
        size("recipe").alias("purposes"),
        "cluster",
        "distance",
    )
    return TreatmentClusters(assignments_df, clusters_df)


def _assign_clusters(recipes_df: DataFrame, k: int) -> DataFrame:
    """Add `cluster` to weighted recipes. With at most `k` recipes, each gets its own cluster."""
    recipes_df, metrics = materialize_measured(recipes_df, count=count("*"))
    if metrics["count"] <= k:
        ranked_df = top_k(recipes_df, k, [col("recipe")])
        return ranked_df.selectExpr("recipe", "weight", "rank - 1 AS cluster")
    features_df = with_multi_hot_flags(recipes_df, "recipe", "features")
    estimators = [
        KMeans(k=k, seed=seed, weightCol="weight", predictionCol="cluster")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        recipes_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
