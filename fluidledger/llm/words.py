"""Words, and hashes of runs of words, for use inside tasks.

A word is a run of characters other than ASCII white space, which is also what `bytes.split` finds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_CHUNK_BYTES = 1 << 20
_PADDING = b" " * 8


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a column into runs of about a megabyte, which bounds a task's working arrays."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // _CHUNK_BYTES)) + 1
    bounds = pairwise([0, *cuts.tolist(), len(texts)])
    return (slice(start, end) for start, end in bounds if end > start)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut by the `row_runs` of one column."""
    return (batch[run] for batch in batches for run in iter_chunk_slices(batch[column]))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; null counts as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """64 bits for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_texts(texts: Sequence[bytes]) -> list[np.ndarray]:
    """For each of many texts, 64 bits for each of its words; not the bits of `hash_words`.

    A word of up to 15 bytes is hashed where it lies, from its first eight bytes, its last seven and
    its length. Only longer ones become Python objects.
    """
    joined = b" ".join([_PADDING, *texts, _PADDING])
    starts, ends = word_spans(joined).T
    lengths = (ends - starts).view(np.uint64)
    eight_from = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    front = eight_from[starts] << (8 - np.minimum(lengths, 8)) * 8
    back = (eight_from[ends - 7] << 8) * (lengths > 8) | lengths
    hashes = _mix64(_mix64(back) + front)
    long = np.flatnonzero(lengths > 15)
    hashes[long] = hash_words(
        [joined[start:end] for start, end in zip(starts[long], ends[long])]
    )
    text_ends = len(_PADDING) + np.cumsum([len(text) + 1 for text in texts])
    return np.split(hashes, starts.searchsorted(text_ends))[:-1]


def word_spans(text: bytes) -> np.ndarray:
    """One row (start, end) for each word, in bytes."""
    codes = np.frombuffer(text, np.uint8)
    return find_true_runs((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))


def _mix64(values: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64: a one-to-one mapping in which every bit moves all others."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class RollingHash:
    """Hashes every run of `width` consecutive words to `bits` bits; seeds are independent."""

    def __init__(self, width: int, bits: int = 64, seed: int = 0) -> None:
        self.width = width
        self._spare_bits = np.uint64(64 - bits)
        self._factors = hash_words(
            [b"%d:%d" % (seed, i) for i in range(width)]
        ) | np.uint64(1)

    def __call__(self, word_hashes: np.ndarray) -> np.ndarray:
        if len(word_hashes) < self.width:
            return np.empty(0, np.int64)
        sums = np.correlate(word_hashes, self._factors, "valid")
        return (sums >> self._spare_bits).view(np.int64)


def find_true_runs(flags: np.ndarray) -> np.ndarray:
    """One row (start, end) for each maximal run of true values; the end is exclusive."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2)
