"""Frequent itemset mining for additive chemicals used together in a job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from fluidledger.operators.joins import build_lookup, join_lookup
from fluidledger.operators.projection import project_with_barrier
from fluidledger.preparation.ingredients import is_disclosed
from fluidledger.schema import CAS, JOB_KEYS, PURPOSE, WELL
from fluidledger.sources.scratch import materialize, materialize_measured
from fluidledger.sources.tables import empty_table

_EXTENSIONS_SCHEMA = (
    "items array<string>, next array<struct<item: string, jobs: bigint>>"
)


def find_frequent_itemsets(
    clean_df: DataFrame, min_percent: int = 2, min_jobs: int = 20
) -> DataFrame:
    """Return all sets of two or more disclosed additives that meet both thresholds, with support.

    Itemsets grow by one chemical per iteration. Each intermediate row holds a frequent prefix
    (`items`), its candidate extensions (`rest`) and the number of `jobs` sharing both. All counts
    use partial aggregation that can spill, so a chemical used in every job is counted across
    all tasks rather than causing skew.
    """
    additives_df = project_with_barrier(clean_df, *JOB_KEYS, PURPOSE, CAS).filter(
        isnotnull(PURPOSE) & is_disclosed()
    )
    job_chemicals_df = materialize(additives_df.select(*JOB_KEYS, CAS).distinct())
    num_jobs = job_chemicals_df.select(*JOB_KEYS).distinct().count()
    min_count = max(min_jobs, -(-num_jobs * min_percent // 100))

    level_dfs = [empty_table(clean_df.sparkSession, _EXTENSIONS_SCHEMA)]
    candidates_df = _build_baskets(job_chemicals_df, min_count)
    while True:
        grouped_df = candidates_df.groupBy("items", "rest").agg(
            F.sum("jobs").alias("jobs")
        )
        grouped_df, metrics = materialize_measured(grouped_df, jobs=F.sum("jobs"))
        if (metrics["jobs"] or 0) < min_count:
            break
        extensions = build_lookup(_frequent_extensions(grouped_df, min_count))
        level_dfs.append(extensions.table)
        candidates_df = _extend_itemsets(
            join_lookup(grouped_df, extensions, ["items"], "inner", "xxhash64(rest)")
        )

    itemsets_df = (
        reduce(DataFrame.union, level_dfs)
        .filter("size(items) > 0")
        .select("*", inline("next"))
    )
    itemset = sort_array(array_append("items", col("item")))
    return itemsets_df.select(
        array_join(itemset, " + ").alias("cas_set"),
        size(itemset).alias("set_size"),
        "jobs",
        try_divide("jobs", lit(num_jobs)).alias("support"),
    )


def _build_baskets(job_chemicals_df: DataFrame, min_count: int) -> DataFrame:
    """Collect each job's frequent chemicals, rarest first so that baskets share suffixes.

    An infrequent chemical cannot be in any frequent itemset. Pruning those first bounds basket
    size by the number of frequent chemicals, regardless of how many rows a job has.
    """
    frequent_df = (
        job_chemicals_df.groupBy(CAS).count().filter(col("count") >= min_count)
    )
    pruned_df = join_lookup(
        job_chemicals_df, frequent_df, [CAS], "inner", f"xxhash64({WELL}, start_date)"
    )
    sorted_items = sort_array(collect_list(struct("count", CAS)))[CAS]
    baskets_df = pruned_df.groupBy(*JOB_KEYS).agg(sorted_items.alias("rest"))
    return baskets_df.selectExpr(
        "CAST(array() AS array<string>) AS items", "rest", "1L AS jobs"
    )


def _frequent_extensions(candidates_df: DataFrame, min_count: int) -> DataFrame:
    """Collect each itemset's frequent extensions in `next`, with each extended set's job count."""
    grouped = candidates_df.withColumn("item", explode("rest")).groupBy("items", "item")
    frequent_df = grouped.agg(F.sum("jobs").alias("jobs")).filter(
        col("jobs") >= min_count
    )
    return frequent_df.groupBy("items").agg(
        collect_list(struct("item", "jobs")).alias("next")
    )


def _extend_itemsets(candidates_df: DataFrame) -> DataFrame:
    pruned_df = candidates_df.selectExpr(
        "items", "array_intersect(rest, next.item) AS rest", "jobs"
    )
    exploded_df = pruned_df.selectExpr("*", "posexplode(rest) AS (place, item)")
    return exploded_df.filter("place + 1 < size(rest)").selectExpr(
        "array_append(items, item) AS items",
        "slice(rest, place + 2, size(rest)) AS rest",
        "jobs",
    )
