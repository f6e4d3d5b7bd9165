"""Find near-duplicate products by ingredients: misspellings, or one blend under several names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    grouping,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from fluidledger.operators.joins import (
    build_lookup,
    join_group_summary,
    join_lookup,
    collect_salt_mask,
)
from fluidledger.operators.projection import project_with_barrier
from fluidledger.preparation.ingredients import is_disclosed
from fluidledger.schema import CAS, PRODUCT, PURPOSE, SUPPLIER, WELL
from fluidledger.sources.scratch import materialize

# Two blends are similar if the Jaccard index of their chemical sets is at least 4/5.
_SHARED, _OUT_OF = 4, 5
_MIN_CHEMICALS = 4


def find_similar_pairs(rows: DataFrame) -> DataFrame:
    """Return every pair of additive products with similar blends, with their Jaccard index.

    Identical blends are deduplicated before comparison. Prefix filtering limits candidates to
    blends that share two of their rarest chemicals, as all similar blends must. Water and other
    common ingredients therefore generate no candidates, and there are no false negatives.
    """
    products = build_lookup(_build_blends(rows))
    similar_blends = _find_similar_blends(products.table.select("blend").distinct())
    salt = "xxhash64(first)"
    # A blend sold under many names fans out into many pairs, so repartition by name to avoid skew.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    left = products.table.withColumnRenamed("product", "first").repartition(
        parallelism, "first"
    )
    left_joined = join_lookup(left, similar_blends, ["blend"], "inner", salt).select(
        "first",
        "shared",
        (col("shared") / _union_size()).alias("jaccard"),
        col("other").alias("blend"),
    )
    pairs = join_lookup(left_joined, products, ["blend"], "inner", salt).filter(
        "first < product"
    )
    return pairs.select("first.*", "product.*", "shared", "jaccard").toDF(
        "supplier_a", "product_a", "supplier_b", "product_b", "shared", "jaccard"
    )


def _build_blends(rows: DataFrame) -> DataFrame:
    """Return each `product` with its `blend`: chemicals in at least half its wells, rarest first.

    This bounds the blend size at twice the product's average chemical count per well.
    """
    additives = project_with_barrier(rows, WELL, PURPOSE, SUPPLIER, PRODUCT, CAS)
    listings = additives.dropna(subset=[PURPOSE, SUPPLIER, PRODUCT]).select(
        struct(SUPPLIER, PRODUCT).alias("product"),
        when(is_disclosed(), col(CAS)).alias(CAS),
        WELL,
    )
    counts = materialize(
        listings.groupingSets([["product", CAS], ["product"]], "product", CAS).agg(
            count_distinct(WELL).alias("wells"), (grouping(CAS) == 1).alias("is_total")
        )
    )
    totals = counts.filter("is_total").select(
        "product", col("wells").alias("all_wells")
    )
    common = (
        counts.filter(isnotnull(CAS))
        .join(totals, "product")
        .filter("2 * wells >= all_wells")
    )
    salt = "xxhash64(product)"
    cas_frequency = common.groupBy(CAS).agg(
        count("*").alias("products"), collect_salt_mask(salt)
    )
    sorted_cas = sort_array(collect_list(struct("products", CAS)))[CAS]
    with_frequency = join_group_summary(common, cas_frequency, [CAS], "inner", salt)
    blends = with_frequency.groupBy("product").agg(sorted_cas.alias("blend"))
    return blends.filter(size("blend") >= _MIN_CHEMICALS)


def _find_similar_blends(blends: DataFrame) -> DataFrame:
    """Pair each blend with itself and every similar `other`, with intersection size `shared`.

    A similar blend lacks at most a fifth of a blend's chemicals, so their two rarest shared
    chemicals fall within a prefix of length size // 5 + 2 in both blends.
    """
    prefix = expr(f"slice(blend, 1, int(size * {_OUT_OF - _SHARED} div {_OUT_OF}) + 2)")
    blend_lookup = build_lookup(blends.selectExpr("xxhash64(blend) AS id", "blend"))
    signatures = (
        blend_lookup.table.withColumn("size", size("blend"))
        .select("*", posexplode(prefix).alias("place", "second"))
        .select(
            "id",
            "size",
            "second",
            explode(F.slice("blend", 1, "place")).alias("rarest"),
        )
    )
    # Self-join without the blend arrays, salting by id to split skewed buckets. The arrays are
    # joined back once per remaining candidate pair.
    right = signatures.toDF("other_id", "other_size", "second", "rarest")
    cores = blends.sparkSession.sparkContext.defaultParallelism
    candidates = materialize(
        join_lookup(
            signatures.repartition(cores, "id"),
            right,
            ["rarest", "second"],
            "inner",
            "id",
        )
        .filter("id <= other_id")
        .filter(
            f"least(size, other_size) * {_OUT_OF} >= greatest(size, other_size) * {_SHARED}"
        )
        .select("id", "other_id")
        .distinct()
    )
    left_joined = join_lookup(
        candidates, blend_lookup, ["id"], "inner", "other_id"
    ).selectExpr("other_id AS id", "id AS other_id", "blend AS other")
    overlaps = join_lookup(
        left_joined, blend_lookup, ["id"], "inner", "other_id"
    ).select("blend", "other", size(array_intersect("blend", "other")).alias("shared"))
    similar_pairs = overlaps.filter(col("shared") * _OUT_OF >= _union_size() * _SHARED)
    symmetric_pairs = (
        "array(struct(blend, other), named_struct('blend', other, 'other', blend))"
    )
    return similar_pairs.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "shared"
    )


def _union_size() -> Column:
    return size("blend") + size("other") - col("shared")
