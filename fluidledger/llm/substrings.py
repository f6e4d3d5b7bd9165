"""Cross-document substring deduplication using fixed-block anchors.

When a document is split into non-overlapping blocks of half a window, every window contains a full
block. A block index, a seventh the size of a window index, therefore misses no duplicates.

1. Index: map each distinct block to the first document that contains it.
2. Probe: look up every rolling window of block length. A hit marks the position in both documents.
3. Extend: expand each marked position left and right into the full windows that contain it.
   Windows that also occur in an earlier document are merged into maximal repeats.

Extensions are compared by 96-bit hashes rather than pairwise, so the cost is linear rather than
quadratic: a passage shared by a million documents produces a million rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, flatten, when

from fluidledger.llm.tables import settle, materialize_with_cleanup, select_text_columns
from fluidledger.llm.words import (
    RollingHash,
    hash_texts,
    split_batches,
    find_true_runs,
    to_utf8_bytes,
    word_spans,
)

_ANCHOR_SCHEMA = "doc_id long, anchor long"
_EXTENSION_SCHEMA = "doc_id long, key long, second_key long, outranked boolean"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " repeats array<struct<start: long, end: long>>"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, passes: int = 2
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller ID.

    Returns one row per input row: `doc_id`, the remaining `text` in its original layout, `n_words`
    before removal, `n_removed`, and the maximal `repeats` as word positions (end exclusive).
    Probes are shuffled in `passes` passes, which lowers peak disk usage without changing results.

    Null text is treated as empty, and long texts are not truncated. Texts shorter than the window
    and repeats within a document are unchanged. Rows with the same ID aren't deduplicated against
    each other, and rows with a null ID are excluded from matching. Empty input returns no rows.
    Other columns are ignored, regardless of name.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be at least 1")
    rows = select_text_columns(documents)
    rows_with_id = rows.filter("doc_id IS NOT NULL")
    matcher = _Matcher(window)

    def join_anchor_hits() -> DataFrame:
        return rows_with_id.join(
            _find_anchor_hits(rows_with_id, matcher, passes).hint("merge"), "doc_id"
        )

    def find_duplicate_keys() -> DataFrame:
        return _find_duplicate_windows(
            materialize_with_cleanup(join_anchor_hits).mapInArrow(
                matcher.extend, _EXTENSION_SCHEMA
            )
        )

    duplicate_keys = materialize_with_cleanup(find_duplicate_keys).hint("merge")
    return rows.join(duplicate_keys, "doc_id", "left").mapInArrow(
        matcher.cut, _RESULT_SCHEMA
    )


def _find_anchor_hits(rows: DataFrame, matcher: _Matcher, passes: int) -> DataFrame:
    """Return each document's `anchors` that match an earlier block or a later document's probe."""
    blocks = rows.mapInArrow(matcher.blocks, _ANCHOR_SCHEMA)
    # Materializing the index makes both sides of the join plain shuffles, so adaptive query
    # execution can split the skewed probes of a very common block across tasks.
    index = settle(blocks.groupBy("anchor").agg(F.min("doc_id").alias("first_doc")))

    def probe_index(pass_idx: int) -> DataFrame:
        probes = rows.mapInArrow(
            partial(matcher.probes, pass_idx, passes), _ANCHOR_SCHEMA
        )
        index_shard = index.filter(col("anchor") % passes == pass_idx).hint("merge")
        hits = probes.join(index_shard, "anchor").filter("doc_id > first_doc")
        doc_anchors = hits.selectExpr(
            "explode(array(doc_id, first_doc)) AS doc_id", "anchor"
        )
        return settle(
            doc_anchors.groupBy("doc_id").agg(collect_set("anchor").alias("anchors"))
        )

    all_hits = reduce(DataFrame.union, map(probe_index, range(passes)))
    return all_hits.groupBy("doc_id").agg(
        flatten(collect_list("anchors")).alias("anchors")
    )


def _find_duplicate_windows(extensions: DataFrame) -> DataFrame:
    """Return the `keys` of each document's windows that also occur in an earlier document.

    Windows already flagged as duplicates within their batch (`outranked`) are also partitioned by
    `doc_id` to avoid skew, so even the most common window sends just one row per batch to its task.
    """
    is_batch_duplicate = col("outranked")
    window_spec = Window.partitionBy(
        "key", "second_key", when(is_batch_duplicate, col("doc_id"))
    )
    with_first_doc = extensions.withColumn(
        "first_doc", F.min("doc_id").over(window_spec)
    )
    duplicates = with_first_doc.filter(
        is_batch_duplicate | (col("doc_id") > col("first_doc"))
    )
    return duplicates.groupBy("doc_id").agg(collect_list("key").alias("keys"))


class _Matcher:
    """The text processing stages. Anchor collisions only add work, so 48-bit hashes suffice."""

    def __init__(self, window: int) -> None:
        self._anchors = RollingHash((window + 1) // 2, bits=48)
        self._keys = RollingHash(window, seed=1)
        self._second_keys = RollingHash(window, bits=32, seed=2)

    def blocks(self, batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            yield self._anchor_rows(batch, step=self._anchors.width)

    def probes(self, pass_idx: int, passes: int, batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            rows = self._anchor_rows(batch, step=1)
            yield rows.filter(rows["anchor"].to_numpy() % passes == pass_idx)

    def extend(self, batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            hits = (anchors.values.to_numpy() for anchors in batch["anchors"])
            windows = list(
                map(
                    self._windows_around, hash_texts(to_utf8_bytes(batch["text"])), hits
                )
            )
            doc_id = np.repeat(
                batch["doc_id"].to_numpy(),
                [doc_windows.shape[1] for doc_windows in windows],
            )
            rows = np.vstack([doc_id, np.hstack(windows)])
            rows = rows[:, np.lexsort(rows)]
            is_group_start = np.ones(len(doc_id), bool)
            is_group_start[1:] = (rows[1:, 1:] != rows[1:, :-1]).any(axis=0)
            is_batch_duplicate = (
                rows[0] > rows[0, is_group_start][np.cumsum(is_group_start) - 1]
            )
            yield pa.record_batch(
                [*rows, is_batch_duplicate],
                ["doc_id", "key", "second_key", "outranked"],
            )

    def cut(self, batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            original_texts = to_utf8_bytes(batch["text"])
            keys = (key_list.values for key_list in batch["keys"])
            hashes = hash_texts(original_texts)
            texts, repeats = zip(
                *map(self._without_repeats, original_texts, hashes, keys)
            )
            n_removed = [sum(end - start for start, end in spans) for spans in repeats]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(texts, pa.string()),
                    "n_words": pa.array(map(len, hashes), pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                    "repeats": pa.array(repeats, _SPANS_TYPE),
                }
            )

    def _anchor_rows(self, batch: pa.RecordBatch, step: int) -> pa.RecordBatch:
        anchors = [
            self._anchors(hashes)[::step]
            for hashes in hash_texts(to_utf8_bytes(batch["text"]))
        ]
        doc_id = np.repeat(batch["doc_id"].to_numpy(), list(map(len, anchors)))
        return pa.record_batch({"doc_id": doc_id, "anchor": np.concatenate(anchors)})

    def _windows_around(self, hashes: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Return both hash keys of each window that contains a matched anchor."""
        if len(hashes) < self._keys.width:
            return np.empty((2, 0), np.int64)
        kernel = np.ones(self._keys.width - self._anchors.width + 1, bool)
        has_anchor = np.convolve(np.isin(self._anchors(hashes), hits), kernel, "valid")
        return np.vstack(
            [self._keys(hashes)[has_anchor], self._second_keys(hashes)[has_anchor]]
        )

    def _without_repeats(
        self, text: bytes, hashes: np.ndarray, keys: pa.Array | None
    ) -> tuple[bytes, list[tuple[int, int]]]:
        if keys is None or len(hashes) < self._keys.width:
            return text, []
        is_duplicate = np.isin(self._keys(hashes), keys.to_numpy())
        repeats = find_true_runs(
            np.convolve(is_duplicate, np.ones(self._keys.width, bool))
        )
        word_starts = np.append(word_spans(text)[:, 0], len(text))
        bounds = [0, *word_starts[repeats.ravel()].tolist(), len(text)]
        deduplicated_text = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return deduplicated_text, list(map(tuple, repeats.tolist()))
