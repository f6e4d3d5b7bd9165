"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in NumPy.

Sequences are concatenated in flat arrays. Training and decoding are vectorised across a batch, one
time step at a time, so Python only loops over the length of the longest sequence.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from fluidledger.llm.descent import minimise

# Maximum number of tokens for which all label pairs are scored at once.
_WIDEST_RUN = 2048


class _PackedSequences:
    """Tokens in time-major order, longest sequence first, so each time step is a contiguous slice.

    The i-th token of a step belongs to the same sequence as the i-th token of the previous step.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
        positions = (
            np.arange(len(sequence_ids)) - (lengths.cumsum() - lengths)[sequence_ids]
        )
        bounds = np.append(0, np.bincount(positions).cumsum())
        length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
        self.slot = bounds[positions] + length_rank[sequence_ids]
        self.token = np.empty_like(self.slot)
        self.token[self.slot] = np.arange(len(sequence_ids))
        self.steps = [slice(start, end) for start, end in pairwise(bounds.tolist())]

    def links(self) -> list[tuple[slice, slice]]:
        """Return (previous, current) slices for each step after the first, in bounded chunks."""
        chunks = []
        for prev, curr in pairwise(self.steps):
            offset = curr.start - prev.start
            for start in range(curr.start, curr.stop, _WIDEST_RUN):
                end = min(start + _WIDEST_RUN, curr.stop)
                chunks.append((slice(start - offset, end - offset), slice(start, end)))
        return chunks


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each token's label on the best path. `emissions` has shape (tokens, labels)."""
    packed = _PackedSequences(lengths)
    links = packed.links()
    scores = np.ascontiguousarray(emissions[packed.token].T)
    for prev, curr in links:
        scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(axis=0)
    labels = scores.argmax(axis=0)
    for prev, curr in reversed(links):
        labels[prev] = (scores[:, prev] + transitions[:, labels[curr]]).argmax(axis=0)
    return labels[packed.slot]


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label probabilities and expected transition counts by forward-backward."""
    packed = _PackedSequences(lengths)
    links = packed.links()
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))[
        packed.token
    ]
    exp_transitions = np.exp(transitions)
    forward = _normalise_rows(exp_emissions)
    backward = np.ones_like(exp_emissions)
    for prev, curr in links:
        forward[curr] = _normalise_rows(
            forward[prev] @ exp_transitions * exp_emissions[curr]
        )
    counts = np.zeros_like(exp_transitions)
    for prev, curr in reversed(links):
        weighted_backward = exp_emissions[curr] * backward[curr]
        prev_backward = weighted_backward @ exp_transitions.T
        normaliser = (forward[prev] * prev_backward).sum(axis=1, keepdims=True)
        counts += (forward[prev] / normaliser).T @ weighted_backward * exp_transitions
        backward[prev] = _normalise_rows(prev_backward)
    return _normalise_rows(forward * backward)[packed.slot], counts


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 0.3,
    steps: int = 100,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by L2-regularised maximum likelihood.

    `features` has two rows, holding the token and feature index of each active feature. `labels`
    has one value per token, and `shape` is the weight matrix shape, (features, labels).
    """
    n_features, n_labels = shape
    token_idx, feature_idx = features
    has_prev = np.ones(len(labels), bool)
    has_prev[(lengths.cumsum() - lengths)[lengths > 0]] = False
    observed_counts = np.zeros((n_labels, n_labels))
    np.add.at(observed_counts, (np.roll(labels, 1)[has_prev], labels[has_prev]), 1)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:n_features]
        transitions = params[n_features:]
        emissions = _sum_by_group(token_idx, weights, feature_idx, len(labels))
        emission_grad, expected_counts = marginals(emissions, transitions, lengths)
        emission_grad[np.arange(len(labels)), labels] -= 1
        weight_grad = _sum_by_group(feature_idx, emission_grad, token_idx, n_features)
        return (
            np.vstack([weight_grad, expected_counts - observed_counts])
            + l2_penalty * params
        )

    params = minimise(
        compute_gradient, np.zeros((n_features + n_labels, n_labels)), steps, rate=0.15
    )
    return params[:n_features], params[n_features:]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, rows: np.ndarray, count: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column[rows], count) for column in values.T.copy()],
        axis=1,
    )
