"""Iterative graph algorithms that converge in few iterations, even on long chains.

Each iteration is materialized to truncate the lineage. A digest computed during the write is used
to detect convergence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from fluidledger.functions.hashing import multiset_digest, wide_hash
from fluidledger.operators.joins import join_group_summary, collect_salt_mask
from fluidledger.sources.scratch import materialize_measured


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, given two-column undirected edges.

    The minimum node itself has no output row. Implements the alternating large-star, small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    node = col("node")
    neighbor = col("other")
    min_node = col("lowest")

    def with_min_node(pairs_df: DataFrame) -> DataFrame:
        salt_expr = "xxhash64(other)"
        min_nodes_df = pairs_df.groupBy("node").agg(
            least(node, F.min(neighbor)).alias("lowest"), collect_salt_mask(salt_expr)
        )
        return join_group_summary(pairs_df, min_nodes_df, ["node"], "inner", salt_expr)

    def contract_stars(directed_df: DataFrame) -> DataFrame:
        symmetric_df = directed_df.union(directed_df.select(neighbor, node))
        large_star_df = (
            with_min_node(symmetric_df)
            .filter(neighbor > node)
            .select(neighbor, min_node)
        )
        neighbors_df = with_min_node(large_star_df.toDF("node", "other"))
        small_star_df = neighbors_df.select(explode(array(node, neighbor)), min_node)
        return small_star_df.toDF("node", "other").filter(node != neighbor).distinct()

    endpoint_cols = edges_df.columns
    directed_df = edges_df.select(greatest(*endpoint_cols), least(*endpoint_cols)).toDF(
        "node", "other"
    )
    stars_df = _iterate_until_converged(
        directed_df.filter(node != neighbor).distinct(), contract_stars, node, neighbor
    )
    return stars_df.toDF("node", "component")


def resolve_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Resolve each `node` to its terminal node, given one (node, next node) edge per node.

    Returns the terminal node as `final` and the path length as `hops`. A path that enters a cycle
    resolves to the cycle's minimum node, with null `hops`. Uses pointer jumping, which doubles the
    distance covered in each iteration.
    """

    def jump_pointers(paths_df: DataFrame) -> DataFrame:
        successors_df = paths_df.toDF(
            "ahead", *(f"onward_{column}" for column in paths_df.columns[1:])
        )
        salt_expr = "xxhash64(node)"
        lookup_df = (
            paths_df.groupBy("ahead")
            .agg(collect_salt_mask(salt_expr))
            .join(successors_df, "ahead")
        )
        return join_group_summary(
            paths_df, lookup_df, ["ahead"], "left", salt_expr
        ).selectExpr(
            "node",
            "coalesce(onward_ahead, ahead) AS ahead",
            "hops + coalesce(onward_hops, 0) AS hops",
            "least(lowest, onward_lowest) AS lowest",
            "onward_lowest AS lowest_beyond",
        )

    initial_paths_df = edges_df.toDF("node", "ahead").selectExpr(
        "node", "ahead", "1L AS hops", "ahead AS lowest", "ahead AS lowest_beyond"
    )
    # `lowest` is the minimum node visited. `lowest_beyond` is the minimum in the second half of the
    # path: null once the path terminates, or the cycle's minimum once that half covers the cycle.
    paths_df = _iterate_until_converged(
        initial_paths_df, jump_pointers, *map(col, ("node", "lowest", "lowest_beyond"))
    )
    return paths_df.selectExpr(
        "node",
        "coalesce(lowest_beyond, ahead) AS final",
        "if(lowest_beyond IS NULL, hops, NULL) AS hops",
    )


def _iterate_until_converged(
    df: DataFrame, step: Callable[[DataFrame], DataFrame], *convergence_cols: Column
) -> DataFrame:
    digest = multiset_digest(wide_hash(*convergence_cols))
    df, previous_metrics = materialize_measured(df, digest=digest)
    while True:
        df, metrics = materialize_measured(step(df), digest=digest)
        if metrics == previous_metrics:
            return df
        previous_metrics = metrics
