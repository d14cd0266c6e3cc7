"""A document quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

The class prior comes from best bin estimation (Garg et al., "Mixture Proportion Estimation and PU Learning",
2021). The weights minimise the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator" (2017).

Each style ratio is binned, and the model has one weight per bin. Spark can therefore count the documents in every
bin combination in a single pass, and the risk computed from those counts equals the risk over the full corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.arrays import lengths_to_offsets
from trackmill.llm.descent import minimize_adam, sigmoid
from trackmill.llm.signals import RATIOS, SIGNALS

# Bin boundaries for each ratio. They give 331,776 combinations, regardless of corpus size.
BIN_EDGES = {
    "word_length": (3, 10),
    "symbols": (0.02, 0.1, 0.3),
    "dup_lines": (0.1, 0.4),
    "repeats": (0.2, 0.5, 0.8),
    "variety": (0.6, 0.8),
    "echoes": (0.05, 0.15, 0.4),
    "letters": (0.6, 0.75, 0.9),
    "capitals": (0.15, 0.5),
    "short_words": (0.03, 0.08, 0.15),
    "noise": (0.03, 0.15, 0.4),
}

_BIN_INDEX_EXPRS = [
    " + ".join(f"IF({RATIOS[name]} > {edge}, 1, 0)" for edge in edges)
    for name, edges in BIN_EDGES.items()
]
# The first weight is the intercept.
_WEIGHT_OFFSETS = 1 + lengths_to_offsets(
    [len(edges) + 1 for edges in BIN_EDGES.values()]
)
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class QualityModel:
    """Model weights and the class prior (the positive fraction of the unlabelled documents) used to fit them."""

    weights: np.ndarray
    prior: float

    def score(self, signals: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1] to the output of ``with_signals``. Null or blank text scores 0."""
        terms = (
            f" + array({', '.join(f'{weight:.17e}' for weight in self.weights[start:stop])})[{bin_expr}]"
            for bin_expr, start, stop in zip(
                _BIN_INDEX_EXPRS, _WEIGHT_OFFSETS, _WEIGHT_OFFSETS[1:]
            )
        )
        margin = f"{self.weights[0]:.17e}{''.join(terms)}"
        return signals.withColumn(
            "score", F.expr(f"IF(n_words = 0, 0D, 1 / (1 + exp(-({margin}))))")
        )


class _FeatureHistogram:
    """The relative frequency of each bin combination among labelled positives and among all documents."""

    def __init__(
        self,
        bin_indices: np.ndarray,
        positive_counts: np.ndarray,
        total_counts: np.ndarray,
    ):
        self._active = np.column_stack(
            (np.zeros(len(bin_indices), int), bin_indices + _WEIGHT_OFFSETS[:-1])
        )
        self.n_trusted = max(positive_counts.sum(), 1)
        self.n_all = max(total_counts.sum(), 1)
        self.trusted, self.everything = (
            positive_counts / self.n_trusted,
            total_counts / self.n_all,
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return sigmoid(weights[self._active].sum(axis=1))

    def gradient(
        self, margin_grads: np.ndarray, weights: np.ndarray, decay: float
    ) -> np.ndarray:
        """Compute the weight gradient, including weight decay, from the risk's derivative at each cell's margin."""
        weight_grads = np.bincount(
            self._active.ravel(),
            np.repeat(margin_grads, self._active.shape[1]),
            len(weights),
        )
        return weight_grads + decay * np.append(0, weights[1:])


def _fit_ranking_model(histogram: _FeatureHistogram, decay: float) -> np.ndarray:
    """Fit a positive-versus-unlabelled logistic regression, which ranks documents by quality."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        scores = histogram.scores(weights)
        return histogram.gradient(
            histogram.everything * scores - histogram.trusted * (1 - scores),
            weights,
            decay,
        )

    return minimize_adam(
        gradient, np.zeros(_WEIGHT_OFFSETS[-1]), steps=_TRAINING_STEPS, rate=0.1
    )


def _estimate_class_prior(histogram: _FeatureHistogram, scores: np.ndarray) -> float:
    """Estimate the class prior with best bin estimation.

    Assuming the top-scoring documents are all positive, the prior is the ratio of the unlabelled fraction to the
    labelled positive fraction above a threshold. Use the threshold that minimises the ratio's upper confidence bound.
    """
    ranks = np.unique(-scores, return_inverse=True)[1]
    positive_tail, unlabelled_tail = (
        np.cumsum(np.bincount(ranks, freqs))
        for freqs in (histogram.trusted, histogram.everything)
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    if not len(positive_tail):
        return 1.0
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * size))
        for size in (histogram.n_trusted, histogram.n_all)
    )
    best_index = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(min(unlabelled_tail[best_index] / positive_tail[best_index], 1))


def _minimise_pu_risk(
    histogram: _FeatureHistogram,
    prior: float,
    initial_weights: np.ndarray,
    decay: float,
) -> np.ndarray:
    """Minimise the non-negative PU risk with sigmoid loss.

    The risk is ``prior * R(positive, +1) + max(0, R(unlabelled, -1) - prior * R(positive, -1))``.
    """
    negative_mass = histogram.everything - prior * histogram.trusted

    def gradient(weights: np.ndarray) -> np.ndarray:
        scores = histogram.scores(weights)
        score_grads = (
            negative_mass if negative_mass @ scores > 0 else 0
        ) - prior * histogram.trusted
        return histogram.gradient(score_grads * scores * (1 - scores), weights, decay)

    return minimize_adam(gradient, initial_weights, steps=_TRAINING_STEPS, rate=0.05)


def fit_quality_model(
    signals: DataFrame,
    is_positive: Column,
    *,
    prior: float | None = None,
    decay: float = 1e-4,
) -> QualityModel:
    """Fit a model to the output of ``with_signals``. ``is_positive`` marks known high-quality rows; null is false.

    Every row, labelled or not, counts as a sample from the unlabelled corpus, so the labelled positives should be a
    random sample of its high-quality documents. If ``prior`` is omitted, it is estimated by two-fold cross-fitting:
    each fold is ranked by a model trained on the other. With no labelled positives, training is skipped and every
    document that contains words scores 0.5.
    """
    bin_cols = (
        F.expr(bin_expr).alias(f"level_{i}")
        for i, bin_expr in enumerate(_BIN_INDEX_EXPRS)
    )
    fold_col = F.pmod(F.xxhash64(*SIGNALS), F.lit(2))
    counts_df = (
        signals.where("n_words > 0")
        .groupBy(*bin_cols, fold_col)
        .agg(F.count_if(is_positive), F.count("*"))
    )
    table = np.array(sorted(counts_df.collect()), np.int64).reshape(
        -1, len(BIN_EDGES) + 3
    )
    if not table[:, -2].any():
        return QualityModel(
            np.zeros(_WEIGHT_OFFSETS[-1]), 0.5 if prior is None else prior
        )

    subsets = (table, table[table[:, -3] == 0], table[table[:, -3] == 1])
    full_histogram, *folds = (
        _FeatureHistogram(subset[:, :-3], subset[:, -2], subset[:, -1])
        for subset in subsets
    )
    if prior is None:
        fold_scores = (
            held_out.scores(_fit_ranking_model(train, decay))
            for held_out, train in zip(folds, reversed(folds))
        )
        prior = float(
            np.mean(
                [
                    _estimate_class_prior(held_out, scores)
                    for held_out, scores in zip(folds, fold_scores)
                ]
            )
        )
    return QualityModel(
        _minimise_pu_risk(
            full_histogram, prior, _fit_ranking_model(full_histogram, decay), decay
        ),
        prior,
    )
