"""Near-duplicate clustering with SimHash, with candidates pruned by the pigeonring principle.

Split the bits into a ring of m = distance + 1 segments. Two fingerprints within the distance have a
segment from which every chain of l consecutive segments differs in at most l * distance / m bits
(Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). The chain
of length one must match exactly, so that segment is the bucket key; longer chains prune a bucket's
candidate pairs before the full Hamming distance check.

Oversized buckets are split recursively by the same rule, using a new ring of the bits that still
vary among their members. No edges are lost, and each task compares one bounded bucket at a time,
even for a very large corpus or a very large cluster of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, row_number, struct

from fluidledger.llm.tables import select_text_columns
from fluidledger.llm.words import split_batches, to_utf8_bytes
from fluidledger.operators.graph import connected_components
from fluidledger.operators.joins import join_group_summary, collect_salt_mask
from fluidledger.sources.scratch import materialize, materialize_measured

_SHINGLE_SEED = 42
_BUCKET_KEYS = ["ring", "start", "shared"]
_MEMBER_SCHEMA = "ring long, start long, shared long, fingerprint long, node long"

Batches = Iterator[pa.RecordBatch]


def simhash_clusters(
    documents: DataFrame, shingle: int = 4, distance: int = 4, bucket_size: int = 1024
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and the cluster's `component_id` per input row.

    Fingerprints are connected if their Hamming distance is at most `distance`, and a cluster is
    identified by its smallest ID. Shingles are `shingle` consecutive words with A-Z lowercased; a
    shorter text is a single shingle. Null or blank text has fingerprint zero and is clustered
    normally. Long texts are not truncated, and tied bits are 0.

    Duplicate rows are preserved, and empty input returns no rows. Rows with a null ID are excluded
    from clustering and get a null `component_id`. Other columns are ignored, regardless of name.
    """
    fingerprints = materialize(
        select_text_columns(documents).mapInArrow(
            partial(_fingerprint_batches, shingle), "doc_id long, fingerprint long"
        )
    )
    salt_expr = "xxhash64(doc_id)"
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), collect_salt_mask(salt_expr)
        )
    )
    edges = find_hamming_edges(nodes.filter("node IS NOT NULL"), distance, bucket_size)
    clusters = nodes.join(connected_components(edges).hint("merge"), "node", "left")
    return join_group_summary(
        fingerprints, clusters.hint("merge"), ["fingerprint"], place=salt_expr
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "if(doc_id IS NULL, NULL, coalesce(component, node)) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the lowest-ID document of each `simhash_clusters` cluster, with all its columns.

    If several rows share that ID, one is kept. Rows with a null ID are unclustered and all kept.
    """
    clusters = simhash_clusters(documents, shingle, distance)
    canonical_ids = clusters.filter("doc_id = component_id").select("doc_id")
    canonical_df = documents.join(canonical_ids.hint("merge"), "doc_id", "left_semi")
    row_struct = struct(*(canonical_df[f"`{column}`"] for column in documents.columns))
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(col("row").cast("string"))
    )
    ranked = canonical_df.select("doc_id", row_struct.alias("row")).withColumn(
        "rank", rank
    )
    return (
        ranked.filter("rank = 1")
        .select("row.*")
        .union(documents.filter("doc_id IS NULL"))
    )


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, bucket_size: int = 1024
) -> DataFrame:
    """Return edges (`node`, `other`) that connect all distinct fingerprints within `distance`.

    `fingerprints` has a `fingerprint` and a `node` ID. Each bucket emits a spanning forest of its
    matching pairs, so the edge count scales with the number of fingerprints rather than pairs.
    """
    if not 0 <= distance < 64 or bucket_size < 2**distance:
        raise ValueError(
            "distance must be from 0 to 63, and bucket_size at least 2 ** distance"
        )
    salt_expr = "xxhash64(node)"
    pending_df = fingerprints.selectExpr("-1L AS ring", "fingerprint", "node")
    levels = []
    while True:
        members = pending_df.mapInArrow(
            partial(_assign_buckets, distance + 1), _MEMBER_SCHEMA
        )
        bucket_stats = members.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
            collect_salt_mask(salt_expr),
        )
        buckets, metrics = materialize_measured(
            bucket_stats.filter("size > 1"), largest=F.max("size")
        )
        members_with_stats = join_group_summary(
            members, buckets.hint("merge"), _BUCKET_KEYS, "inner", salt_expr
        )
        small_buckets = members_with_stats.filter(col("size") <= bucket_size).groupBy(
            *_BUCKET_KEYS
        )
        levels.append(
            small_buckets.agg(
                collect_list(struct("fingerprint", "node")).alias("members")
            )
        )
        if (metrics["largest"] or 0) <= bucket_size:
            break
        oversized_df = members_with_stats.filter(col("size") > bucket_size)
        pending_df = materialize(
            oversized_df.selectExpr("varying AS ring", "fingerprint", "node").distinct()
        )
    buckets = reduce(DataFrame.union, levels)
    return buckets.mapInArrow(
        partial(_build_bucket_edges, distance), "node long, other long"
    )


def split_ring_mask(ring: int, count: int) -> np.ndarray:
    """Split the set bits of `ring` into masks for `count` consecutive, nearly equal segments."""
    bits = np.array([1 << bit for bit in range(64) if ring >> bit & 1], np.uint64)
    return np.array(
        [segment.sum() for segment in np.array_split(bits, count)], np.uint64
    )


def find_candidate_pairs(
    fingerprints: np.ndarray, chain: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs within every longer chain's threshold, in a bucket keyed on `chain[0]`."""
    indices = np.arange(len(fingerprints))
    left, right = np.nonzero(indices[:, None] < indices)
    prefix_masks = np.bitwise_or.accumulate(chain)
    for length in range(2, len(chain)):
        prefix_distance = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[right]) & prefix_masks[length - 1]
        )
        is_candidate = prefix_distance <= length * distance // len(chain)
        left = left[is_candidate]
        right = right[is_candidate]
    return left, right


def _fingerprint_batches(shingle: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        fingerprints = [
            _compute_fingerprint(text.lower().split(), shingle)
            for text in to_utf8_bytes(batch["text"])
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": pa.array(fingerprints, "int64")}
        )


def _compute_fingerprint(words: list[bytes], shingle: int) -> int:
    shingles = zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SHINGLE_SEED))
    bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def _segment_masks_by_row(rings: np.ndarray, count: int) -> np.ndarray:
    unique_rings, index = np.unique(rings, return_inverse=True)
    return np.array([split_ring_mask(ring, count) for ring in unique_rings.tolist()])[
        index
    ]


def _assign_buckets(count: int, batches: Batches) -> Batches:
    """Emit one row per fingerprint and segment, keyed by the bits all bucket members must share."""
    for batch in batches:
        ring, fingerprints, node = (column.to_numpy() for column in batch.columns)
        for start, segment in enumerate(
            _segment_masks_by_row(ring, count).view(np.int64).T
        ):
            columns = [
                ring,
                np.full_like(ring, start),
                fingerprints & (segment | ~ring),
                fingerprints,
                node,
            ]
            yield pa.record_batch(columns, [*_BUCKET_KEYS, "fingerprint", "node"])


def _build_bucket_edges(distance: int, batches: Batches) -> Batches:
    for batch in batches:
        segment_masks = _segment_masks_by_row(batch["ring"].to_numpy(), distance + 1)
        rotated_indices = (
            batch["start"].to_numpy()[:, None] + np.arange(distance + 1)
        ) % (distance + 1)
        all_fingerprints, all_nodes = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        offsets = np.cumsum(batch["members"].value_lengths().to_numpy())[:-1]
        buckets = zip(
            np.split(all_fingerprints.view(np.uint64), offsets),
            np.split(all_nodes, offsets),
        )
        edges = [np.empty((2, 0), np.int64)]
        for (fingerprints, nodes), chain in zip(
            buckets, np.take_along_axis(segment_masks, rotated_indices, axis=1)
        ):
            left, right = find_candidate_pairs(fingerprints, chain, distance)
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance
            )
            if is_match.any():
                edges.append(_spanning_forest(nodes, left[is_match], right[is_match]))
        # Near duplicates produce redundant edges across buckets; merge them into one forest.
        unique_nodes, node_indices = np.unique(np.hstack(edges), return_inverse=True)
        forest = _spanning_forest(unique_nodes, *node_indices.reshape(2, -1))
        yield pa.record_batch(list(forest), ["node", "other"])


def _spanning_forest(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge index pairs into components and return edges to each root (its lowest-index node)."""
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        endpoint_roots = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, endpoint_roots[1], endpoint_roots[0])
        while (root != root[root]).any():
            root = root[root]
    return np.vstack([nodes, nodes[root]])[:, root != np.arange(len(nodes))]
