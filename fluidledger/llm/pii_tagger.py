"""PII tagging with a conditional random field (CRF) over the shapes of tokens and their neighbours.

A word shape maps uppercase letters to A, lowercase to a and digits to 0, so `(212)` is `(000)`.
Each line of a text is one sequence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from fluidledger.llm import crf
from fluidledger.llm.pii_patterns import Span
from fluidledger.llm.words import find_true_runs

# Cue words that signal PII or distinguish it from non-sensitive numbers; each gets its own shape.
_CUES = """
    mr mr. mrs mrs. ms. miss dr. prof. mme herr frau sra. dear name regards, sincerely, is
    phone telephone tel tel. mobile fax call card visa ssn iban [at] (at) [dot] (dot)
    password passwd pwd secret token key api_key apikey bearer
    order invoice isbn version commit checksum
"""
_CUE_SHAPES = {
    cue + mark: b"=" + cue.rstrip(b".")
    for cue in _CUES.encode().split()
    for mark in (b"", b":")
}
_SEPARATORS = ';="<>'
_TRAILING_PUNCTUATION = ".,:!?'"
_CONTEXT_OFFSETS = (-2, -1, 0, 1)
_MAX_EXACT_SHAPE_LENGTH = 24
_REPEATED_CHAR_RUN = re.compile(rb"(.)\1+", re.S)
# Alternating letters and digits, as in a random key; their exact order carries no signal.
_ALPHANUMERIC_RUN = re.compile(rb"[Aa0]{4,}")


def _shape_code(character: str) -> int:
    if character.isspace() or character in _SEPARATORS:
        return ord(" ")
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0" if character in "0123456789" else character)


_TO_SHAPE = bytes(_shape_code(chr(code)) for code in range(256))
_TO_LOWER = bytes(
    32 if shape == 32 else code for code, shape in enumerate(_TO_SHAPE)
).lower()


class _Tokens:
    """The concatenated tokens of a batch of texts, encoded as one byte per code point."""

    def __init__(self, texts: Sequence[str]) -> None:
        joined = "\n".join(texts).encode("latin-1", "replace")
        shapes = joined.translate(_TO_SHAPE)
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.starts, self.ends = find_true_runs(np.frombuffer(shapes, np.uint8) != 32).T
        line_ends = np.flatnonzero(np.frombuffer(joined + b"\n", np.uint8) == 10)
        lengths = np.diff(self.starts.searchsorted(line_ends), prepend=0)
        self.lengths = lengths[lengths > 0]
        # ID 0 is the empty shape, used as padding at both ends of a line.
        shape_ids = defaultdict(count(1).__next__, {b"": 0})
        token_shapes = map(
            _CUE_SHAPES.get, joined.translate(_TO_LOWER).split(), shapes.split()
        )
        self._numbers = np.fromiter(
            map(shape_ids.__getitem__, token_shapes), np.intp, len(self.starts)
        )
        self.shapes = list(shape_ids)

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the shape ID at `offset` from each token, or 0 if that is outside its line."""
        line_ids = np.repeat(np.arange(len(self.lengths)), self.lengths)
        indices = np.arange(len(line_ids)) + offset
        same_line = (
            (indices >= 0)
            & (indices < len(line_ids))
            & (line_ids.take(indices, mode="clip") == line_ids)
        )
        return self._numbers.take(indices, mode="clip") * same_line


def _shape_features(shape: bytes) -> list[bytes]:
    """Return a shape's features, coarse to exact, so unseen shapes still have known features."""
    if shape.startswith(b"=") or not shape:
        return [b"any", b"cue" + shape]
    stripped = shape.rstrip(_TRAILING_PUNCTUATION.encode()) or shape
    char_classes = bytes(sorted(set(stripped)))
    features = [b"any", b"closed %d" % (stripped != shape), b"classes " + char_classes]
    runs = _REPEATED_CHAR_RUN.sub(rb"\1", stripped)
    features.append(
        b"runs " + _ALPHANUMERIC_RUN.sub(b"x", runs)[:_MAX_EXACT_SHAPE_LENGTH]
    )
    if b"0" in stripped:
        features.append(b"size %d %b" % (len(stripped).bit_length(), char_classes))
        features.append(
            b"exact "
            + stripped[:_MAX_EXACT_SHAPE_LENGTH] * (not _ALPHANUMERIC_RUN.search(runs))
        )
    return features


@dataclass(frozen=True)
class ShapeTagger:
    """A trained CRF with BIO labels: 0 is outside; kind k has 2k + 1 (begin), 2k + 2 (inside)."""

    kinds: tuple[str, ...]
    traits: dict[bytes, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]) -> ShapeTagger:
        """Train on texts annotated with the (kind, start, end) of every PII span."""
        kinds = tuple(
            sorted({kind for text_spans in spans for kind, _, _ in text_spans})
        )
        tokens = _Tokens(texts)
        labels = np.zeros(len(tokens.starts), np.intp)
        for text_start, text_spans in zip(tokens.text_starts, spans):
            for kind, start, end in text_spans:
                first_token = tokens.ends.searchsorted(text_start + start, "right")
                span_labels = labels[
                    first_token : tokens.starts.searchsorted(text_start + end)
                ]
                span_labels[:] = 2 * kinds.index(kind) + 2
                span_labels[:1] -= 1
        feature_index = defaultdict(count().__next__)
        features_by_shape = [
            [feature_index[feature] for feature in _shape_features(shape)]
            for shape in tokens.shapes
        ]
        features = [
            (token_idx, feature_id * len(_CONTEXT_OFFSETS) + offset_idx)
            for offset_idx, offset in enumerate(_CONTEXT_OFFSETS)
            for token_idx, shape_id in enumerate(tokens.neighbours(offset).tolist())
            for feature_id in features_by_shape[shape_id]
        ]
        pairs = np.array(features, np.intp).reshape(-1, 2).T.copy()
        weight_dims = (len(feature_index) * len(_CONTEXT_OFFSETS), 2 * len(kinds) + 1)
        weights, transitions = crf.fit(pairs, labels, tokens.lengths, weight_dims)
        weights = weights.reshape(len(feature_index), len(_CONTEXT_OFFSETS), -1).astype(
            np.float32
        )
        return cls(kinds, dict(feature_index), weights, transitions.astype(np.float32))

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the (kind, start, end) PII spans of each text using Viterbi decoding."""
        tokens = _Tokens(texts)
        features_by_shape = (
            [self.traits[f] for f in _shape_features(s) if f in self.traits]
            for s in tokens.shapes
        )
        scores = np.stack(
            [
                self.weights[feature_ids].sum(axis=0)
                for feature_ids in features_by_shape
            ],
            axis=1,
        )
        emissions = sum(
            table.take(tokens.neighbours(offset), axis=0)
            for table, offset in zip(scores, _CONTEXT_OFFSETS)
        )
        labels = crf.viterbi(emissions, self.transitions, tokens.lengths)
        line_starts = set(np.append(0, tokens.lengths.cumsum()).tolist())
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for token_idx in np.flatnonzero(labels).tolist():
            text_idx = (
                tokens.text_starts.searchsorted(tokens.starts[token_idx], "right") - 1
            )
            text_start = tokens.text_starts[text_idx]
            start = int(tokens.starts[token_idx] - text_start)
            end = int(tokens.ends[token_idx] - text_start)
            kind_idx, is_inside = divmod(int(labels[token_idx]) - 1, 2)
            if (
                is_inside
                and token_idx not in line_starts
                and (labels[token_idx - 1] - 1) // 2 == kind_idx
            ):
                start = spans_by_text[text_idx].pop()[1]
            end = start + max(
                len(texts[text_idx][start:end].rstrip(_TRAILING_PUNCTUATION)), 1
            )
            spans_by_text[text_idx].append((self.kinds[kind_idx], start, end))
        return spans_by_text
