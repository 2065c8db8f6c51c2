"""Heuristic labelling functions for text quality, and a label model that estimates their accuracy.

No ground truth is needed: expectation-maximisation infers the accuracies from agreement between
the functions. See Dawid and Skene, "Maximum likelihood estimation of observer error-rates using
the EM algorithm", Applied Statistics 1979.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from milepost.llm.logistic import sigmoid

BAD, GOOD, ABSTAIN = 0, 1, 2


class LabellingFunction(NamedTuple):
    """Votes good if ``measure`` is in ``typical``, bad if outside ``tolerable``, else abstains."""

    measure: str
    typical: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, metrics: Mapping[str, np.ndarray]) -> np.ndarray:
        values = metrics[self.measure]
        bounds = (self.typical, self.tolerable)
        in_range = [(low <= values) & (values <= high) for low, high in bounds]
        return np.select(in_range, [GOOD, ABSTAIN], BAD).astype(np.uint8)


# Heuristic thresholds for prose, applied to the metrics from ``text_statistics``.
LABELLING_FUNCTIONS = (
    LabellingFunction("word_length", (3.5, 7), (2.5, 12)),
    LabellingFunction("symbols", (0, 0.005), (0, 0.05)),
    LabellingFunction("capitals", (0.002, 0.08), (0, 0.3)),
    LabellingFunction("punctuation", (0.005, 0.07), (0.002, 0.13)),
    LabellingFunction("short_words", (0.1, 0.6), (0.03, 0.85)),
    LabellingFunction("plain_words", (0.7, 0.97), (0.5, 0.995)),
    LabellingFunction("sentences", (0.02, 0.2), (0.005, 0.5)),
    LabellingFunction("stutters", (0, 0.03), (0, 0.2)),
    LabellingFunction("repeats", (0, 0.1), (0, 0.7)),
    LabellingFunction("dup_lines", (0, 0.1), (0, 0.4)),
    LabellingFunction("top_word", (0, 0.12), (0, 0.35)),
    LabellingFunction("variety", (0.8, 1), (0.65, 1)),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: ``prior`` is P(good), ``chances[truth, labeller, vote]`` P(vote | truth)."""

    prior: float
    chances: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 200
    ) -> LabelModel:
        """Fit the model to the distinct vote ``patterns``, weighted by their ``counts``.

        EM is initialised by assuming that each bad vote multiplies P(good) by 0.25, which also
        determines which latent class is the good one.
        """
        one_hot_votes = np.eye(3)[patterns]
        prob_good = 0.25 ** (patterns == BAD).sum(axis=1)
        for _ in range(max_iterations):
            class_counts = np.stack([1 - prob_good, prob_good]) * counts
            vote_counts = np.einsum("tp,plv->tlv", class_counts, one_hot_votes) + 1
            prior = (class_counts[GOOD].sum() + 1) / (counts.sum() + 2)
            model = cls(prior, vote_counts / vote_counts.sum(axis=2, keepdims=True))
            prob_good, prev_prob_good = model.posterior(patterns), prob_good
            if np.allclose(prob_good, prev_prob_good, rtol=0, atol=1e-7):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes."""
        log_ratios = np.log(self.chances[GOOD] / self.chances[BAD])
        total_log_ratio = log_ratios[np.arange(votes.shape[1]), votes].sum(axis=1)
        return sigmoid(total_log_ratio + np.log(self.prior / (1 - self.prior)))

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.chances * np.array([1 - self.prior, self.prior])[:, None, None]
        return (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint[:, :, :ABSTAIN].sum(
            axis=(0, 2)
        )
