"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def deduplicate_substrings(rows: list[tuple], ngram_size: int = 13) -> list[tuple]:
    """Remove n-grams seen in earlier documents; return (ID, original word count, words left)."""
    first_doc_ids: dict[tuple[str, ...], int] = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in word_ngrams(split_words(text), ngram_size):
            first_doc_ids.setdefault(ngram, doc_id)
    result = []
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for i, ngram in enumerate(word_ngrams(words, ngram_size)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed.update(range(i, i + ngram_size))
        result.append(
            (doc_id, len(words), [w for i, w in enumerate(words) if i not in removed])
        )
    return result


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = word_ngrams(words, min(4, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def cluster_by_hamming_distance(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component of near-duplicate fingerprints."""
    clusters: dict[int, int] = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in clusters else [root_id]
        clusters.setdefault(root_id, root_id)
        while stack:
            current = fingerprints[stack.pop()]
            for other_id, fingerprint in fingerprints.items():
                if (
                    other_id not in clusters
                    and (current ^ fingerprint).bit_count() <= max_distance
                ):
                    clusters[other_id] = root_id
                    stack.append(other_id)
    return clusters


def compute_text_stats(text: str | None) -> tuple:
    """Return word, character, symbol, duplicate-line and repeat-word counts, plus `base_failed`."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    n_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate: str) -> bool:
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(candidate)))
        )
        return sum(value // 10 + value % 10 for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 16 <= len(digits(s)) <= 19 and passes_luhn(s),
        ),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def alignment_score(item: list, passage: list) -> int:
    """Return the full-matrix Smith-Waterman score: 2 for a match, -1 for a mismatch or a gap."""
    scores = Counter()
    for i, left in enumerate(item):
        for j, right in enumerate(passage):
            diagonal = scores[i - 1, j - 1] + (2 if left == right else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return max(scores.values(), default=0)
