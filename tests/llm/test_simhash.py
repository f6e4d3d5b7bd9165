"""Tests that SimHash fingerprints and clusters match brute force, regardless of bucket splitting."""

from __future__ import annotations

from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from fluidledger.llm import queries
from fluidledger.llm.simhash import (
    find_candidate_pairs,
    drop_near_duplicates,
    find_hamming_edges,
    split_ring_mask,
    simhash_clusters,
)
from fluidledger.operators.graph import connected_components
from tests.llm.brute_force import cluster_by_hamming_distance, simhash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_tables,
    generate_text,
    table,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_query_matches_brute_force(spark, tmp_path):
    original = generate_text(600, 1)
    rows = [row for row in EDGE_CASE_DOCUMENTS if row[0] != 909]
    rows += [
        (1, original),
        (2, original.upper()),
        (3, generate_text(600, 2)),
        (4, "Two  Words"),
    ]
    rows += [(10 + i, f"{original} {generate_text(3 * i, i)}") for i in range(25)]
    clusters = cluster_by_hamming_distance(
        {i: simhash(text) for i, text in rows if i is not None}, 4
    )
    expected = [(i, f"{simhash(text):016x}", clusters.get(i)) for i, text in rows]
    result_df = queries.near_duplicate_classes(
        spark, write_corpus_tables(tmp_path, documents=rows)
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)
    assert (
        clusters[2] == clusters[11] == 1 and clusters[3] == 3 and clusters[903] == 901
    )


def test_splitting_skewed_buckets_preserves_clusters(spark_at_scale):
    rng = Random(0)
    centre = rng.getrandbits(63)
    neighbours = {
        centre ^ sum(1 << bit for bit in rng.sample(range(40), 4)) for _ in range(150)
    }
    fingerprints = dict(
        enumerate(neighbours | {rng.getrandbits(63) for _ in range(50)})
    )
    nodes = spark_at_scale.createDataFrame(
        fingerprints.items(), "node long, fingerprint long"
    )
    components = dict(
        collect_sorted_rows(
            connected_components(find_hamming_edges(nodes, 4, bucket_size=16))
        )
    )
    expected = cluster_by_hamming_distance(fingerprints, 4)
    assert {node: components.get(node, node) for node in fingerprints} == expected
    assert 50 < len(set(expected.values())) < len(fingerprints)


@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=4))
def test_near_duplicate_pair_passes_chain_filter_from_some_matching_segment(
    fingerprint, flipped_bits
):
    xor_mask = sum(1 << bit for bit in flipped_bits)
    pair = np.array([fingerprint, fingerprint ^ xor_mask], np.uint64)
    chains = (np.roll(split_ring_mask(-1, 5), -start) for start in range(5))
    viable_chains = (chain for chain in chains if not xor_mask & int(chain[0]))
    assert any(len(find_candidate_pairs(pair, chain, 4)[0]) for chain in viable_chains)


def test_chain_filter_prunes_pair_over_distance_limit_on_next_segment():
    fingerprints = np.array([0, 0b11 << 13, 1 << 20], np.uint64)
    left, right = find_candidate_pairs(fingerprints, split_ring_mask(-1, 5), 4)
    assert (left.tolist(), right.tolist()) == ([0], [2])


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = generate_text(300, 1)
    other_text = generate_text(300, 2)
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (7, other_text),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    documents = table(spark, "documents", rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "rank") == [
        (i, "extra") for i in (None, 3, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash_clusters(table(spark, "documents", [])).isEmpty()
