"""Quality scoring by positive-unlabelled (PU) learning on trusted documents and web text.

If a fraction `prior` of web text is positive (high quality), its negative-label loss minus `prior`
times that of the trusted documents is an unbiased estimate of the risk on the negatives alone.
Keeping that estimate non-negative prevents overfitting (Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator", 2017).

The prior is estimated first (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021):
the texts most similar to the trusted set include almost no negatives, so the prior is the fraction
of web text in that top score range divided by the fraction of trusted text in it.

Weights are first fitted on bounded samples. Refinement passes then aggregate the unlabelled loss
and gradient over all rows to correct the sample estimates as gradient descent continues (Johnson
and Zhang, 2013). Feature extraction, the prior's histograms and scoring also use all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, lit, pmod, xxhash64

from fluidledger.llm.descent import minimise
from fluidledger.llm.tables import select_text_columns
from fluidledger.llm.text_features import NUM_SURFACE_FEATURES, WORD_BUCKETS, describe
from fluidledger.llm.words import iter_chunk_slices, split_batches, to_utf8_bytes
from fluidledger.sources.scratch import materialize, materialize_measured

_SCORE_BINS = 1000
_STEPS, _RATE, _PENALTY = 300, 0.1, 1e-4
_PASSES, _PASS_STEPS, _PASS_DECAY = 8, 30, 0.7
_WORD_SCALE = 0.5
# The prior estimation model also scores its own training rows, so it is strongly regularised.
_SIMILARITY_PENALTY = 50

# Maps (design matrix, weights) to the mean negative-label loss, followed by its gradient.
_Loss = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over each feature's signed deviation from the trusted-text baseline."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    prior: float = 0.5

    def design(self, features: np.ndarray) -> np.ndarray:
        centred = features - self.centre
        surface = centred[:, :NUM_SURFACE_FEATURES] / self.spread
        outlier_features = np.tanh(
            np.maximum(np.hstack([surface, -surface]) - 2, 0) / 2
        )
        word_features = _WORD_SCALE * centred[:, NUM_SURFACE_FEATURES:]
        intercept = np.ones((len(features), 1), np.float32)
        return np.hstack(
            [intercept, outlier_features, np.tanh(surface / 4), word_features]
        )

    def score(self, features: Column) -> Column:
        """Score a column of serialised features, or return the prior if the model is unfitted."""
        if self.weights is None:
            return lit(self.prior)

        @arrow_udf("double")
        def quality_score(column: pa.Array) -> pa.Array:
            logits = [
                self.design(_to_feature_matrix(column[chunk])) @ self.weights
                for chunk in iter_chunk_slices(column)
            ]
            return pa.array(_sigmoid(np.concatenate([[], *logits])).round(6))

        return quality_score(features)


def score_quality(
    documents: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Return `doc_id`, a quality `score` from 0 to 1, and the `prior` used for each input row.

    `trusted` lists the `doc_id` of known high-quality documents; the full corpus is the unlabelled
    set. Training uses every unlabelled row and at most `sample_rows` trusted rows, sampled by hash.

    A score depends only on the full text, with no truncation. Null text is treated as empty, and
    duplicate rows and rows with a null ID are scored normally. Null, duplicate and unknown IDs in
    `trusted` are ignored. With no trusted documents, every score is the given prior, or 0.5. Empty
    input returns no rows. Other columns are ignored, regardless of name.
    """
    features_df = materialize(
        select_text_columns(documents).select(
            "doc_id", _extract_features().alias("features")
        )
    )
    trusted_df, metrics = materialize_measured(
        features_df.join(trusted.select("doc_id"), "doc_id", "left_semi"),
        rows=F.count("*"),
    )
    model = QualityModel(
        np.empty(0), np.empty(0), prior=0.5 if prior is None else prior
    )
    if metrics["rows"]:
        model = _fit(features_df, trusted_df, prior, sample_rows)
    score = model.score(col("features")).alias("score")
    return features_df.select("doc_id", score, lit(model.prior).alias("prior"))


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the prior as the upper-tail ratio with the lowest upper confidence bound.

    Both inputs are score histograms, with bins in ascending order.
    """
    tails = [np.cumsum(counts[::-1]) / counts.sum() for counts in (trusted, unlabelled)]
    trusted_tail, unlabelled_tail = (tail[tails[0] > 0] for tail in tails)
    margin = sum(
        math.sqrt(math.log(40) / 2 / counts.sum()) for counts in (trusted, unlabelled)
    )
    best_idx = np.argmin((unlabelled_tail + margin) / trusted_tail)
    return float(
        np.clip(unlabelled_tail[best_idx] / trusted_tail[best_idx], 0.01, 0.99)
    )


def non_negative_risk_gradient(
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    weights: np.ndarray,
    correction: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the gradient of `prior * loss(trusted as positive) + max(0, negative-class risk)`.

    Uses the sigmoid loss. If the estimated negative-class risk is below zero, the step increases it
    instead. If `unlabelled` is a sample, `correction` is the full-data loss and gradient minus the
    sample's.
    """
    trusted_risk = prior * _sigmoid_loss(trusted, weights)
    negative_risk = _sigmoid_loss(unlabelled, weights) + correction - trusted_risk
    return (
        -negative_risk[1:]
        if negative_risk[0] < 0
        else (negative_risk - trusted_risk)[1:]
    )


def _fit(
    described: DataFrame, trusted_df: DataFrame, prior: float | None, rows: int
) -> QualityModel:
    sample = _sample(trusted_df, rows)
    centre = np.median(sample, axis=0)
    centre[NUM_SURFACE_FEATURES:] = sample[:, NUM_SURFACE_FEATURES:].mean(axis=0)
    deviation = np.abs(sample - centre)[:, :NUM_SURFACE_FEATURES]
    model = QualityModel(centre, np.quantile(deviation, 0.8, axis=0) + np.float32(0.02))
    trusted = model.design(sample)
    unlabelled = model.design(_sample(described, rows))
    passes = _PASSES if len(unlabelled) < described.count() else 0

    def fit_weights(
        gradient: Callable[..., np.ndarray], loss: _Loss, penalty: float
    ) -> np.ndarray:
        def regularised_gradient(weights: np.ndarray) -> np.ndarray:
            return gradient(weights, correction) + penalty * weights

        correction = 0.0
        weights = minimise(
            regularised_gradient, np.zeros(trusted.shape[1], np.float32), _STEPS, _RATE
        )
        for pass_idx in range(passes):
            full_loss_and_gradient = _mean_loss_and_gradient(
                described, replace(model, weights=weights), loss
            )
            correction = full_loss_and_gradient - loss(unlabelled, weights)
            weights = minimise(
                regularised_gradient,
                weights,
                _PASS_STEPS,
                _RATE * _PASS_DECAY**pass_idx,
            )
        return weights

    def similarity_gradient(
        weights: np.ndarray, correction: np.ndarray | float
    ) -> np.ndarray:
        unlabelled_loss = _logistic_loss(unlabelled, weights) + correction
        return (unlabelled_loss - _logistic_loss(trusted, -weights))[1:]

    if prior is None:
        weights = fit_weights(
            similarity_gradient, _logistic_loss, _SIMILARITY_PENALTY / len(trusted)
        )
        similarity_model = replace(model, weights=weights)
        prior = estimate_prior(
            _score_histogram(trusted_df, similarity_model),
            _score_histogram(described, similarity_model),
        )
    risk_gradient = partial(non_negative_risk_gradient, trusted, unlabelled, prior)
    weights = fit_weights(risk_gradient, _sigmoid_loss, _PENALTY)
    return replace(model, weights=weights.astype(np.float64), prior=prior)


def _sigmoid_loss(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scores = _sigmoid(design @ weights)
    return np.append(scores.sum(), (scores * (1 - scores)) @ design) / len(design)


def _logistic_loss(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = design @ weights
    return np.append(np.logaddexp(0, logits).sum(), _sigmoid(logits) @ design) / len(
        design
    )


def _mean_loss_and_gradient(
    described: DataFrame, model: QualityModel, loss: _Loss
) -> np.ndarray:
    """Compute the mean loss and gradient over all rows; each task emits only partial sums."""
    weights = model.weights.astype(np.float64)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weights) + 2)
        for batch in split_batches(batches, "features"):
            design = model.design(_to_feature_matrix(batch["features"])).astype(
                np.float64
            )
            sums += len(design) * np.append(loss(design, weights), 1)
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    partial_sums = described.select("features").mapInArrow(
        sum_partition, "place long, value double"
    )
    sums = (
        partial_sums.groupBy("place")
        .sum("value")
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
    )
    return (sums[:-1] / sums[-1]).astype(np.float32)


def _extract_features() -> Column:
    @arrow_udf("binary")
    def text_features(column: pa.Array) -> pa.Array:
        texts = (
            text
            for chunk in iter_chunk_slices(column)
            for text in to_utf8_bytes(column[chunk])
        )
        return pa.array([describe(text).tobytes() for text in texts], pa.binary())

    return text_features("text")


def _to_feature_matrix(serialised: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.frombuffer(b"".join(serialised.to_pylist()), np.float16)
    return values.reshape(-1, NUM_SURFACE_FEATURES + WORD_BUCKETS).astype(np.float32)


def _sample(described: DataFrame, rows: int) -> np.ndarray:
    """Sample features, pre-filtering by hash to collect about `rows` regardless of task count."""
    row_hash = xxhash64("doc_id", "features")
    sampled_df = described.filter(pmod(row_hash, lit(described.count())) < rows)
    return _to_feature_matrix(
        sampled_df.orderBy(row_hash).limit(rows).select("features").toArrow()[0]
    )


def _score_histogram(described: DataFrame, model: QualityModel) -> np.ndarray:
    score_bin = floor(model.score(col("features")) * _SCORE_BINS)
    counts = np.zeros(_SCORE_BINS + 1)
    for bin_idx, count in (
        described.select(score_bin.alias("bin")).groupBy("bin").count().collect()
    ):
        counts[bin_idx] = count
    return counts


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
