"""Fixed-length text feature vectors: surface statistics and a hashed bag of words."""

from __future__ import annotations

import string

import numpy as np

from fluidledger.llm.words import RollingHash, hash_words

WORD_BUCKETS = 512

_BYTE_CLASSES = np.array(
    [
        [chr(code) in members for code in range(256)]
        for members in (
            string.ascii_uppercase,
            string.digits,
            ".",
            ",",
            "!?",
            "#*$%&<>",
            "|",
            "\n",
        )
    ],
    np.float64,
)
_PHRASE_HASHER = RollingHash(4)

NUM_SURFACE_FEATURES = len(_BYTE_CLASSES) + 7


def describe(text: bytes) -> np.ndarray:
    """Return a float16 feature vector for the text.

    The first NUM_SURFACE_FEATURES values are surface statistics. The rest are the square roots of
    the relative frequencies of the hashed word buckets.
    """
    word_hashes = hash_words(text.lower().split())
    n_words = max(len(word_hashes), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    bucket_counts = np.bincount(
        word_hashes.view(np.int64) & (WORD_BUCKETS - 1), minlength=WORD_BUCKETS
    )
    ratios = [
        *(_BYTE_CLASSES @ byte_counts / max(len(text), 1)),
        _count_duplicates(word_hashes) / n_words,
        _count_duplicates(_PHRASE_HASHER(word_hashes)) / n_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        bucket_counts.max() / n_words,
        1 - len(set(lines)) / len(lines) if lines else 0,
    ]
    length_features = np.log1p([len(word_hashes), len(text) / n_words])
    return np.concatenate(
        [np.sqrt(ratios), length_features, np.sqrt(bucket_counts / n_words)]
    ).astype(np.float16)


def _count_duplicates(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return np.count_nonzero(sorted_values[1:] == sorted_values[:-1])
