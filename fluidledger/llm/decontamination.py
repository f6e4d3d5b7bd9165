"""Detect benchmark items in training text, including edited or paraphrased copies.

Rare n-grams from the items are used as seeds. When a document contains a seed, the surrounding
passage is aligned with the item word by word (Smith and Waterman, 1981), and the alignment score
determines whether it is a leak.

An n-gram is rare if the corpus frequencies of its words make a chance occurrence unlikely,
regardless of how many items share it. The n-gram's own corpus count is deliberately not used, since
frequently leaked items would then look common. Items that share a passage reuse its alignment work.

The benchmark is broadcast in blocks of bounded size. Each block requires two corpus scans: one for
word frequencies and one for the search. The corpus itself is never shuffled.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    sha2,
    size,
    sort_array,
    struct,
)

from fluidledger.llm.tables import to_valid_utf8, select_text_columns
from fluidledger.llm.words import (
    RollingHash,
    hash_words,
    iter_chunk_slices,
    split_batches,
)
from fluidledger.sources.scratch import materialize

_MATCH, _MISMATCH, _GAP = 2, -1, 1
_RUN_WORDS = 16
_KEPT_CELLS = 1 << 21
_PAIRS_AT_ONCE = 1 << 19
_LEAKS_SCHEMA = "array<struct<score: double, item_id: long, start: long, end: long>>"
_LEAK_ARROW_TYPE = pa.struct(
    {"score": "float64", "item_id": "int64", "start": "int64", "end": "int64"}
)

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
)
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
# Kana and ideographs are written without spaces, so each character counts as a word.
_CJK_CHAR = re.compile(r"[぀-ヿ㐀-鿿]")

# (item IDs, word hashes) for benchmark items with the same normalised text.
_Item = tuple[list[int | None], np.ndarray]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed selection and leak detection.

    A seed is an n-gram of `seed_words` words with at least `seed_bits` bits of information. An item
    with fewer than `min_seeds` such seeds falls back to its rarest n-grams. Every window of the
    item that is long enough to be a leak also contributes its rarest n-gram.

    An alignment is a leak if it reaches `min_score` times the score of a verbatim copy, or the
    score of `min_words` verbatim words. Half of a short item can be a common phrase, so a partial
    match must also reach the score of `phrase_words` words. A new benchmark block starts once the
    current one reaches `block_words` words.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    min_seeds: int = 8
    min_score: float = 0.5
    min_words: int = 13
    phrase_words: int = 6
    block_words: int = 500_000

    def needed_words(self, item_length: int) -> float:
        """Return the leak score threshold for an item of this length, in verbatim words."""
        threshold = min(self.min_score * item_length, self.min_words)
        return max(threshold, min(self.phrase_words, item_length))


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `leaks` (highest score first) for each input row.

    Each leak has an `item_id`, a `score` (at most 1, for a verbatim copy) and the word offsets of
    the aligned passage (`start`, exclusive `end`). Case and punctuation are ignored. An item
    shorter than a seed must match in full and meet the seed rarity threshold, so an item like "Yes"
    flags nothing. Documents and items that are null or have no words never match, and an empty
    benchmark produces no leaks. Long texts are searched in full.

    Items are deduplicated, and score ties are broken by descending item ID. Each document row is
    evaluated independently, regardless of its ID. Empty input returns no rows. Other columns are
    ignored regardless of name.
    """
    leaks = sort_array("leaks", asc=False).alias("leaks")
    annotated = _with_leaks(select_text_columns(documents), benchmark, rules)
    return annotated.select(
        "row.doc_id", (size("leaks") > 0).alias("contaminated"), leaks
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all columns."""
    return (
        _with_leaks(documents, benchmark, rules)
        .filter(size("leaks") == 0)
        .select("row.*")
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage."""
    return _Aligner(passage).align(item)


class _Aligner:
    """Aligns items against one passage, caching results for word sequences they share.

    The scoring matrix is filled row by row. Each cell stores `score * scale + start`, so an
    alignment's start offset propagates with its score. Items are split into content-defined chunks
    by word hash, so shared text gets the same boundaries. Results are cached by (input row, chunk).
    The cache is cleared when it exceeds its size limit, and evicted results are recomputed.
    """

    def __init__(self, passage: np.ndarray) -> None:
        self._passage = passage
        self._scale = len(passage) + 1
        self._fresh = np.arange(self._scale, dtype=np.int64)
        self._outcomes: dict[tuple[bytes, bytes], tuple[bytes, int, int]] = {}

    def align(self, item: np.ndarray) -> tuple[int, int, int]:
        row, best, end = self._fresh.tobytes(), 0, 0
        for chunk in np.split(item, np.flatnonzero(item % _RUN_WORDS == 0)):
            cache_key = (row, chunk.tobytes())
            if cache_key not in self._outcomes:
                if len(self._outcomes) * self._scale > _KEPT_CELLS:
                    self._outcomes.clear()
                self._outcomes[cache_key] = self._advance(
                    np.frombuffer(row, np.int64), chunk
                )
            row, chunk_best, chunk_end = self._outcomes[cache_key]
            if chunk_best // self._scale > best // self._scale:
                best, end = chunk_best, chunk_end
        return *divmod(best, self._scale), end

    def _advance(self, row: np.ndarray, chunk: np.ndarray) -> tuple[bytes, int, int]:
        """Process a chunk of words and return the last row, the best cell seen and its column."""
        scale, best, end = self._scale, 0, 0
        gap_penalties = self._fresh * _GAP * scale
        for word in chunk:
            diagonal = row[:-1] + np.where(
                self._passage == word, _MATCH * scale, _MISMATCH * scale
            )
            row = np.maximum(row - _GAP * scale, self._fresh)
            np.maximum(row[1:], diagonal, out=row[1:])
            row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
            max_idx = int(row.argmax())
            if row[max_idx] // scale > best // scale:
                best, end = int(row[max_idx]), max_idx
        return row.tobytes(), best, end


def _with_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return each document as a `row` struct, with its `leaks` from all benchmark blocks."""
    rows = documents.select(struct("*").alias("row"))
    texts = rows.select(to_valid_utf8("row.text").alias("text"))
    blocks = _iter_item_blocks(benchmark, rules.block_words)
    first_block_leaks = _find_block_leaks(
        to_valid_utf8("row.text"), next(blocks, []), texts, rules
    )
    # Search the remaining blocks sequentially, materialising only their matches.
    content_hash = sha2("text", 256).alias("content")
    block_results = [
        materialize(
            texts.select(
                content_hash,
                explode(_find_block_leaks(col("text"), block, texts, rules)),
            )
        )
        for block in blocks
    ]
    if not block_results:
        return rows.withColumn("leaks", first_block_leaks)
    by_content = (
        reduce(DataFrame.union, block_results)
        .toDF("content", "leak")
        .groupBy("content")
    )
    remaining_leaks = materialize(by_content.agg(collect_set("leak").alias("more")))
    joined = rows.join(
        remaining_leaks, sha2(to_valid_utf8("row.text"), 256) == col("content"), "left"
    )
    return joined.select(
        "row", concat(first_block_leaks, coalesce("more", array())).alias("leaks")
    )


def _hash_normalized_words(text: str | None) -> np.ndarray:
    """Hash each word of a text after normalising case, punctuation and Unicode form."""
    text = text or ""
    if not text.isascii():
        text = _NON_ASCII_PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", text))
        text = _CJK_CHAR.sub(r" \g<0> ", text)
    return hash_words(
        text.casefold().encode().translate(_ASCII_PUNCTUATION_TO_SPACE).split()
    )


def _iter_item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[_Item]]:
    items = benchmark.selectExpr(
        "CAST(item_id AS long)", "CAST(text AS string)"
    ).distinct()
    ids_by_words, n_words = defaultdict(set), 0
    for item_id, text in items.orderBy("text", "item_id").toLocalIterator():
        if len(words := _hash_normalized_words(text)):
            ids_by_words[words.tobytes()].add(item_id)
            n_words += len(words)
        if n_words >= block_words:
            yield _as_items(ids_by_words)
            ids_by_words, n_words = defaultdict(set), 0
    if ids_by_words:
        yield _as_items(ids_by_words)


def _as_items(ids_by_words: dict[bytes, set[int | None]]) -> list[_Item]:
    return [
        (list(ids), np.frombuffer(words, np.uint64))
        for words, ids in ids_by_words.items()
    ]


def _find_block_leaks(
    text: Column, items: list[_Item], texts: DataFrame, rules: LeakRules
) -> Column:
    """Return a column of the leaks found in `text` for one block of benchmark items."""
    if not items:
        return array().cast(_LEAKS_SCHEMA)
    broadcast_block = texts.sparkSession.sparkContext.broadcast(
        (items, _build_seed_index(items, texts, rules))
    )

    @arrow_udf(_LEAKS_SCHEMA)
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = _LeakFinder(*broadcast_block.value, rules)
        for batch in batches:
            chunks = (batch[chunk].to_pylist() for chunk in iter_chunk_slices(batch))
            yield pa.array(
                [finder.leaks(text) for chunk in chunks for text in chunk],
                pa.list_(_LEAK_ARROW_TYPE),
            )

    return find_leaks_udf(text)


class _SortedHashIndex:
    """Index of sorted hashes, with a bitmap prefilter on the low bits to reject most misses."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        self._mask = (64 << len(keys).bit_length()) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[keys.view(np.int64) & self._mask] = True
        max_key_count = int(np.unique_counts(keys).counts.max(initial=1))
        self._at_once = math.ceil(_PAIRS_AT_ONCE / max_key_count)

    def matches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and key indices of all pairs of equal hashes."""
        query_idx = np.flatnonzero(self._occupied[queries.view(np.int64) & self._mask])
        starts = self._keys.searchsorted(queries[query_idx])
        counts = self._keys.searchsorted(queries[query_idx], "right") - starts
        query_idx = query_idx.repeat(counts)
        return query_idx, (starts - counts.cumsum() + counts).repeat(
            counts
        ) + np.arange(len(query_idx))

    def matches_in_turn(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `matches` in batches, to bound memory use even with many duplicate keys."""
        for start in range(0, len(queries), self._at_once):
            query_idx, key_idx = self.matches(queries[start : start + self._at_once])
            yield start + query_idx, key_idx


def _word_information_bits(vocabulary: np.ndarray, texts: DataFrame) -> np.ndarray:
    """Compute each word's self-information from corpus frequencies. `vocabulary` must be sorted."""
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(vocabulary)
    total_idx = len(vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _SortedHashIndex(broadcast_vocabulary.value)
        counts = np.zeros(total_idx + 1, np.int64)
        for batch in split_batches(batches, "text"):
            words = np.concatenate(
                [_hash_normalized_words(text) for text in batch["text"].to_pylist()]
            )
            np.add.at(counts, index.matches(words)[1], 1)
            counts[total_idx] += len(words)
        yield pa.record_batch({"word": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        texts.mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .sum("n")
        .toArrow()
    )
    counts = np.ones(total_idx + 1)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return np.log2(counts[total_idx] / counts[:total_idx])


def _build_seed_index(
    items: list[_Item], texts: DataFrame, rules: LeakRules
) -> dict[int, np.ndarray]:
    """Map each n-gram width to a seed array with rows for hash (sorted), item index and offset."""
    vocabulary = np.unique(np.concatenate([words for _, words in items]))
    word_bits = _word_information_bits(vocabulary, texts)
    hashers = {width: RollingHash(width) for width in range(1, rules.seed_words + 1)}
    seeds = defaultdict(list)
    for item_idx, (_, words) in enumerate(items):
        width = min(rules.seed_words, len(words))
        keys = hashers[width](words)
        ngram_bits = np.convolve(
            word_bits[vocabulary.searchsorted(words)], np.ones(width), "valid"
        )
        is_seed = ngram_bits >= rules.seed_bits
        if width == rules.seed_words:
            is_seed[np.argsort(-ngram_bits, kind="stable")[: rules.min_seeds]] = True
            # Seed every window, or seeds could cluster in one rare passage and miss other leaks.
            window_size = max(math.ceil(rules.needed_words(len(words))) - width + 1, 1)
            windows = sliding_window_view(ngram_bits, min(window_size, len(ngram_bits)))
            is_seed[windows.argmax(axis=1) + np.arange(len(windows))] = True
        positions = np.flatnonzero(is_seed)
        seeds[width].append(
            np.vstack([keys[positions], np.full_like(positions, item_idx), positions])
        )
    tables = {width: np.hstack(arrays) for width, arrays in seeds.items()}
    return {width: table[:, table[0].argsort()] for width, table in tables.items()}


class _LeakFinder:
    """Matches one text at a time against a block's seeds and aligns the passages around hits."""

    def __init__(
        self, items: list[_Item], seeds: dict[int, np.ndarray], rules: LeakRules
    ) -> None:
        self._items, self._rules = items, rules
        self._seeds = [
            (RollingHash(width), _SortedHashIndex(keys.copy()), item_indices, positions)
            for width, (keys, item_indices, positions) in seeds.items()
        ]

    def leaks(self, text: str | None) -> list[tuple[float, int | None, int, int]]:
        words = _hash_normalized_words(text)
        starts_by_item = defaultdict(set)
        for hasher, index, item_indices, positions in self._seeds:
            for word_idx, seed_idx in index.matches_in_turn(hasher(words)):
                for item_idx, item_start in zip(
                    item_indices[seed_idx].tolist(),
                    (word_idx - positions[seed_idx]).tolist(),
                ):
                    starts_by_item[item_idx].add(item_start)
        candidates = defaultdict(set)
        for item_idx, item_starts in starts_by_item.items():
            for bounds in self._passages(
                self._items[item_idx][1], words, sorted(item_starts)
            ):
                candidates[bounds].add(item_idx)
        alignments = defaultdict(list)
        for (offset, stop), candidate_items in candidates.items():
            aligner = _Aligner(words[offset:stop])
            for item_idx in candidate_items:
                score, start, end = aligner.align(self._items[item_idx][1])
                alignments[item_idx].append((score, offset + start, offset + end))
        results = []
        for item_idx, item_alignments in alignments.items():
            (ids, item_words), (score, start, end) = self._items[item_idx], max(
                item_alignments
            )
            if score >= _MATCH * self._rules.needed_words(len(item_words)):
                results += [
                    (score / _MATCH / len(item_words), item_id, start, end)
                    for item_id in ids
                ]
        return results

    def _passages(
        self, item: np.ndarray, words: np.ndarray, item_starts: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate passage bounds around the item start offsets implied by seed hits."""
        min_matches = self._rules.needed_words(len(item))
        # Beyond this many skipped words, the gap penalty exceeds the maximum match score.
        max_gap = math.ceil(len(item) * _MATCH / _GAP)
        # Round the bounds outwards so that similar items share the same passage.
        grid_size = 1 << (len(item) // 2).bit_length()
        split_points = (
            np.flatnonzero(np.diff(item_starts) > len(item) + 2 * max_gap) + 1
        )
        for cluster in np.split(item_starts, split_points):
            offset = max(int(cluster[0]) - max_gap, 0)
            stop = int(cluster[-1]) + len(item) + max_gap
            if np.isin(item, words[offset:stop]).sum() >= min_matches:
                yield offset - offset % grid_size, min(
                    stop + -stop % grid_size, len(words)
                )
