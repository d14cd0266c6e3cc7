"""Quality filtering by weak supervision: rules vote, and a label model estimates their accuracies without labels.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm" (1979). Spark
counts each vote pattern across the corpus. There are at most ``3 ** len(rules)`` patterns, and running
expectation-maximisation on their counts is equivalent to running it on all documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.llm.signals import RATIOS, with_signals

MAX_RULES = 12

# Documents matching this condition are rejected regardless of the votes.
BASE_REJECT_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class Rule(NamedTuple):
    """A labelling function built from SQL conditions: -1 if ``against``, else 1 if ``in_favour``, else 0 (abstain)."""

    name: str
    against: str
    in_favour: str

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.against} THEN -1 WHEN {self.in_favour} THEN 1 ELSE 0 END".format(
            **RATIOS
        )


RULES = (
    Rule(
        "word_length",
        "{word_length} NOT BETWEEN 3 AND 10",
        "{word_length} BETWEEN 4 AND 8",
    ),
    Rule("symbols", "{symbols} > 0.1", "{symbols} < 0.02"),
    Rule("dup_lines", "{dup_lines} > 0.3", "n_lines > 2 AND {dup_lines} < 0.1"),
    Rule("repeats", "{repeats} > 0.4", "{repeats} < 0.15"),
    Rule("variety", "{variety} < 0.7", "{variety} > 0.9"),
    Rule("echoes", "{echoes} > 0.2", "{echoes} < 0.05"),
    Rule("letters", "{letters} < 0.8", "{letters} > 0.9"),
    Rule("capitals", "{capitals} > 0.4", "{capitals} < 0.1"),
    Rule("short_words", "{short_words} < 0.08", "{short_words} > 0.15"),
    Rule("noise", "{noise} > 0.15", "{noise} < 0.03"),
)

# Priors: most documents are high quality, rules rarely vote against those, and each rule detects only some kinds of
# low-quality text. The last value is the priors' pseudo-count in documents, so they only matter in small corpora.
_BELIEVED_GOOD = 0.8
_BELIEVED_ON_GOOD = 0.99
_BELIEVED_ON_BAD = 0.3
_BELIEF_TEXTS = 20


@dataclass(frozen=True)
class LabelModel:
    """The fraction of high-quality documents and each rule's per-class accuracy, excluding abstentions."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of high quality and the log-likelihood ratios of each rule's +1 and -1 votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        return (
            np.log(self.good_share / (1 - self.good_share)),
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )

    def judge(self, signals: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_probability``, ``base_failed`` and ``kept`` columns to the output of ``with_signals``.

        A document is kept if it passes the base check and its probability is at least ``threshold``. If every rule
        abstains, as with null or blank text, the probability is the class prior ``good_share``.
        """
        prior_log_odds, pos_weights, neg_weights = self.evidence()
        terms = (
            f" + CASE {rule.vote} WHEN 1 THEN {pos_weight:.17e} WHEN -1 THEN {neg_weight:.17e} ELSE 0 END"
            for rule, pos_weight, neg_weight in zip(
                self.rules, pos_weights, neg_weights
            )
        )
        probability = F.expr(f"1 / (1 + exp(-({prior_log_odds:.17e}{''.join(terms)})))")
        scored_df = signals.withColumns(
            {
                "quality_probability": probability,
                "base_failed": F.expr(BASE_REJECT_CONDITION),
            }
        )
        return scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality_probability") >= threshold)
        )


def estimate_accuracies(
    rules: Sequence[Rule], votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Run expectation-maximisation on patterns of ``votes`` (1, -1 or 0 per rule), weighted by ``counts``."""
    pos_votes = (votes > 0).astype(float)
    neg_votes = (votes < 0).astype(float)
    voted = pos_votes + neg_votes
    ones = np.ones(len(rules))

    def estimate_smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior_mean: float
    ) -> np.ndarray:
        return (successes + prior_mean * _BELIEF_TEXTS) / (trials + _BELIEF_TEXTS)

    model = LabelModel(
        rules, _BELIEVED_GOOD, _BELIEVED_ON_GOOD * ones, _BELIEVED_ON_BAD * ones
    )
    prev_posterior = np.full(len(counts), np.inf)
    for _ in range(max_steps):
        prior_log_odds, pos_weights, neg_weights = model.evidence()
        posterior = 1 / (
            1
            + np.exp(
                -(prior_log_odds + pos_votes @ pos_weights + neg_votes @ neg_weights)
            )
        )
        if np.abs(posterior - prev_posterior).max(initial=0) < 1e-9:
            break
        pos_counts = counts * posterior
        neg_counts = counts * (1 - posterior)
        prev_posterior = posterior
        sensitivity = np.maximum(
            estimate_smoothed_rate(
                pos_counts @ pos_votes, pos_counts @ voted, _BELIEVED_ON_GOOD
            ),
            0.5,
        )
        # Constrain each rule to be no worse than chance to prevent label switching.
        specificity = np.maximum(
            estimate_smoothed_rate(
                neg_counts @ neg_votes, neg_counts @ voted, _BELIEVED_ON_BAD
            ),
            1 - sensitivity,
        )
        model = LabelModel(
            rules,
            float(
                estimate_smoothed_rate(pos_counts.sum(), counts.sum(), _BELIEVED_GOOD)
            ),
            sensitivity,
            specificity,
        )
    return model


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from the output of ``with_signals``, excluding rows that fail the base check.

    Those rows are rejected regardless of the model and would bias its estimates for the low-quality class. If no
    rows remain, the model falls back to the priors.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    vote_cols = (F.expr(rule.vote).alias(f"vote_{i}") for i, rule in enumerate(rules))
    pattern_counts = (
        signals.where(f"NOT ({BASE_REJECT_CONDITION})")
        .groupBy(*vote_cols)
        .count()
        .collect()
    )
    table = np.array(sorted(pattern_counts), float).reshape(-1, len(rules) + 1)
    return estimate_accuracies(rules, table[:, :-1], table[:, -1])


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Fit a label model to ``docs`` and return the rows it keeps, unchanged.

    The documents are scanned twice but never shuffled.
    """
    signals = with_signals(
        docs.select(F.struct("*").alias("row")), text_column=f"row.{text_column}"
    )
    return (
        fit_label_model(signals, rules)
        .judge(signals, threshold)
        .where("kept")
        .select("row.*")
    )
