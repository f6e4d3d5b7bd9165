"""Test that joins on skewed keys are spread across tasks. Chemicals and products are synthetic."""

from __future__ import annotations

from itertools import combinations
from unittest.mock import patch

from pyspark.sql.functions import spark_partition_id

from fluidledger.curation import products
from fluidledger.learning import combinations as chemical_sets
from fluidledger.operators.joins import join_lookup
from fluidledger.schema import (
    CAS,
    JOB_KEYS,
    PRODUCT,
    PURPOSE,
    SUPPLIER,
    WELL,
    build_schema_ddl,
)
from tests.support.build import make_df


def measure_join_skew(module, join_keys, run_query):
    """Return the query's rows and the largest partition's share of its first `join_keys` join."""
    with patch.object(module, "join_lookup", wraps=join_lookup) as join_spy:
        rows = run_query().collect()
    call = next(call for call in join_spy.call_args_list if call.args[2] == join_keys)
    partition_counts = (
        join_lookup(*call.args).groupBy(spark_partition_id()).count().collect()
    )
    return rows, max(count for _, count in partition_counts) / sum(
        count for _, count in partition_counts
    )


def test_itemset_join_avoids_skew_when_all_jobs_share_a_chemical(spark_at_scale):
    baskets = [("water", *triple) for triple in combinations("abcdefghijkl", 3)]
    rows = [
        (str(n), None, "Gel", cas) for n, basket in enumerate(baskets) for cas in basket
    ]
    clean_df = make_df(
        spark_at_scale, build_schema_ddl([*JOB_KEYS, PURPOSE, CAS]), rows
    )
    itemsets, max_partition_share = measure_join_skew(
        chemical_sets, ["items"], lambda: chemical_sets.find_frequent_itemsets(clean_df)
    )
    assert [(row.set_size, row.jobs) for row in itemsets] == [
        (2, 55)
    ] * 12 and max_partition_share < 0.5


def test_similarity_join_avoids_skew_when_blends_share_rarest_chemicals(spark_at_scale):
    blends = list(combinations("abcdefghijklmn", 12))
    rows = [
        ("1", "Gel", "Acme", str(n), cas)
        for n, blend in enumerate(blends)
        for cas in blend
    ]
    ingredients_df = make_df(
        spark_at_scale, build_schema_ddl([WELL, PURPOSE, SUPPLIER, PRODUCT, CAS]), rows
    )
    similar_pairs, max_partition_share = measure_join_skew(
        products,
        ["rarest", "second"],
        lambda: products.find_similar_pairs(ingredients_df),
    )
    assert len(similar_pairs) == len(blends) * 24 // 2 and max_partition_share < 0.5
