"""A binary linear-chain conditional random field (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

# Tokens are split into lanes of this length so that each recursion step is vectorised across all lanes.
_LANE_LENGTH = 64
_MAX_SCORE = 40.0
_LEARNING_RATE = 1.0


class Sequences(NamedTuple):
    """A batch of sequences with batch-wide token indices. Token `tokens[n]` has feature `features[n]`."""

    bounds: np.ndarray
    tokens: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission scores for tag 1 from `bias` and feature `weights`, and pairwise `transitions` scores."""

    parameters: np.ndarray

    @property
    def transitions(self) -> np.ndarray:
        """The transition score matrix, indexed by [previous tag, next tag]."""
        return self.parameters[:4].reshape(2, 2)

    @property
    def bias(self) -> float:
        """The score of tag 1 for a token without features."""
        return self.parameters[4]

    @property
    def weights(self) -> np.ndarray:
        """Each feature's contribution to the score of tag 1."""
        return self.parameters[5:]

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Sequences, np.ndarray]],
        feature_count: int,
        steps: int = 200,
        l2: float = 0.02,
    ) -> ChainCrf:
        """Maximise the L2-regularised log-likelihood of the tags with AdaGrad. Every batch is used at least once."""
        model = cls(np.zeros(5 + feature_count))
        n_positive = sum(tags.sum() for _, tags in batches)
        n_tokens = sum(len(tags) for _, tags in batches)
        model.parameters[4] = np.log((n_positive + 1e-3) / (n_tokens - n_positive + 1))
        squared_grad_sum = np.full(len(model.parameters), 0.1)
        for sequences, tags in islice(cycle(batches), max(steps, len(batches))):
            gradient = model.gradient(sequences, tags)
            gradient[5:] -= l2 / len(batches) * model.weights
            squared_grad_sum += gradient**2
            model.parameters[:] += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model

    def marginals(self, sequences: Sequences) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token, given its whole sequence."""
        forward, odds, backward = self._forward_backward(sequences)
        odds *= forward * backward
        return odds / (1 + odds)

    def gradient(self, sequences: Sequences, tags: np.ndarray) -> np.ndarray:
        """Return the gradient of the log-likelihood of `tags`: observed counts minus expected counts."""
        forward, odds, backward = self._forward_backward(sequences)
        residuals = tags - 1 / (1 + 1 / (forward * odds * backward))
        next_indices = np.flatnonzero(~_sequence_start_mask(sequences.bounds))
        ones = np.ones(len(next_indices))
        factors = np.exp(self.transitions)
        left = np.stack([ones, (forward * odds)[next_indices - 1]])
        right = np.stack([ones, (odds * backward)[next_indices]])
        expected = factors * np.einsum(
            "in,jn->ij", left / np.einsum("in,ij,jn->n", left, factors, right), right
        )
        observed = np.bincount(
            2 * tags[next_indices - 1] + tags[next_indices], minlength=4
        )
        weight_gradient = np.bincount(
            sequences.features, residuals[sequences.tokens], len(self.weights)
        )
        return np.concatenate(
            [observed - expected.ravel(), [residuals.sum()], weight_gradient]
        )

    def _forward_backward(
        self, sequences: Sequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's forward message, emission and backward message, all as odds of tag 1."""
        scores = self.bias + np.bincount(
            sequences.tokens, self.weights[sequences.features], sequences.bounds[-1]
        )
        odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        factors = np.exp(self.transitions)
        is_start = _sequence_start_mask(sequences.bounds)
        is_end = np.roll(is_start, -1)
        return (
            _forward_messages(odds, is_start, factors),
            odds,
            _forward_messages(odds[::-1], is_end[::-1], factors.T)[::-1],
        )


def _sequence_start_mask(bounds: np.ndarray) -> np.ndarray:
    is_start = np.zeros(bounds[-1] + 1, bool)
    is_start[bounds] = True
    return is_start[:-1]


def _forward_messages(
    odds: np.ndarray, is_start: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Run the forward recursion and return each token's incoming message as odds.

    The result is exact for sequences of any length. The first pass computes a transfer matrix per lane. Chaining these
    gives each lane's initial message, and the second pass computes the messages within each lane.
    """
    n_tokens = len(odds)
    odds, is_start = (
        np.pad(values, (0, -n_tokens % _LANE_LENGTH)).reshape(-1, _LANE_LENGTH).T.copy()
        for values in (odds, is_start)
    )

    def advance(
        alpha0: np.ndarray | float, alpha1: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        alpha1 = alpha1 * odds[step]
        return (
            alpha0 * factors[0, 0] + alpha1 * factors[1, 0],
            alpha0 * factors[0, 1] + alpha1 * factors[1, 1],
        )

    alpha0, alpha1 = np.repeat(np.eye(2)[:, :, None], odds.shape[1], axis=2)
    for step in range(_LANE_LENGTH):
        alpha0, alpha1 = advance(
            np.where(is_start[step], 1.0, alpha0),
            np.where(is_start[step], 1.0, alpha1),
            step,
        )
        scale = 1 / (alpha0[0] + alpha0[1])
        alpha0, alpha1 = alpha0 * scale, alpha1 * scale

    initial_messages = [1.0]
    for m00, m10, m01, m11 in zip(*alpha0.tolist(), *alpha1.tolist()):
        initial_messages.append(
            (m01 + initial_messages[-1] * m11) / (m00 + initial_messages[-1] * m10)
        )

    messages = np.empty_like(odds)
    message = np.array(initial_messages[:-1])
    for step in range(_LANE_LENGTH):
        messages[step] = np.where(is_start[step], 1.0, message)
        alpha0, alpha1 = advance(1.0, messages[step], step)
        message = alpha1 / alpha0
    return messages.T.ravel()[:n_tokens]
