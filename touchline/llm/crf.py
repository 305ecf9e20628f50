"""A linear-chain conditional random field (CRF) with two tags: outside (0) and inside (1).

With two tags, each forward or backward message is a scalar: the odds of the inside tag. Each step
updates it to ``(a * odds + b) / (c * odds + 1)``. These updates compose, so the messages for all
sequences in a batch are computed with a parallel prefix scan instead of a loop over tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from touchline.llm.ragged import RaggedArray, concat_ranges

_MAX_LOG_POTENTIAL = 30.0
_SEQUENCES_PER_STEP = 256
_MIN_STEPS = 300


@dataclass(frozen=True)
class LinearChainCrf:
    """CRF log potentials: an inside-tag weight per feature and a transition weight per tag pair.

    Each token is a row of feature indices, where -1 means no feature. The last weight is 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, tokens: RaggedArray) -> np.ndarray:
        """Return the marginal probability of the inside tag for each token."""
        _, forward, backward = self._messages(tokens)
        odds = forward * backward
        return odds / (1 + odds)

    def gradients(
        self, tokens: RaggedArray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients (expected minus observed counts)."""
        emissions, forward, backward = self._messages(tokens)
        errors = np.repeat(
            1 - 1 / (1 + forward * backward) - tags, tokens.values.shape[1]
        )
        weight_gradient = np.bincount(
            tokens.values.ravel() + 1, errors, len(self.weights) + 1
        )[1:]

        next_idx = np.flatnonzero(tokens.positions)
        ones = np.ones(len(next_idx))
        prev_factors = np.stack([ones, forward[next_idx - 1]])
        next_factors = np.stack([ones, (emissions * backward)[next_idx]])
        joint = (
            prev_factors[:, None]
            * np.exp(self.transitions)[:, :, None]
            * next_factors[None]
        )
        observed = np.bincount(
            2 * tags[next_idx - 1] + tags[next_idx], minlength=4
        ).reshape(2, 2)
        return weight_gradient, (joint / joint.sum(axis=(0, 1))).sum(axis=2) - observed

    def _messages(
        self, tokens: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's emission potential and forward and backward messages, as odds."""
        scores = self.weights[tokens.values].sum(axis=1)
        emissions = np.exp(np.clip(scores, -_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL))
        (_, enter), (leave, stay) = np.exp(self.transitions - self.transitions[0, 0])
        has_prev = tokens.positions > 0
        forward = _scan_odds(
            emissions * stay * has_prev,
            emissions * np.where(has_prev, enter, 1),
            leave * has_prev,
        )
        has_next = np.roll(has_prev, -1)[::-1]
        next_odds = np.roll(emissions, -1)[::-1]
        backward = _scan_odds(
            next_odds * stay * has_next,
            np.where(has_next, leave, 1),
            next_odds * enter * has_next,
        )
        return emissions, forward, backward[::-1]


def fit_crf(
    tokens: RaggedArray,
    tags: np.ndarray,
    num_features: int,
    epochs: int = 5,
    learning_rate: float = 0.7,
    l2: float = 0.1,
) -> LinearChainCrf:
    """Fit a CRF by maximising the L2-regularised log-likelihood with mini-batch AdaGrad."""
    model = LinearChainCrf(np.zeros(num_features + 1), np.zeros((2, 2)))
    params = (model.weights, model.transitions)
    squared_sums = [np.ones_like(param) for param in params]
    num_sequences = len(tokens.sizes)
    rng = np.random.default_rng(0)
    batch_size = min(num_sequences, _SEQUENCES_PER_STEP)
    for _ in range(
        max(_MIN_STEPS, epochs * num_sequences // batch_size) if num_sequences else 0
    ):
        batch_rows = rng.choice(num_sequences, batch_size, replace=False)
        sizes = tokens.sizes[batch_rows]
        idx = np.repeat(tokens.bounds[batch_rows], sizes) + concat_ranges(sizes)
        gradients = model.gradients(
            RaggedArray.of_sizes(tokens.values[idx], sizes), tags[idx]
        )
        for param, gradient, squared_sum in zip(params, gradients, squared_sums):
            gradient = gradient + l2 * batch_size / num_sequences * param
            squared_sum += gradient * gradient
            param -= learning_rate * gradient / np.sqrt(squared_sum)
    return model


def _scan_odds(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``odds[t] = (a[t] * odds[t - 1] + b[t]) / (c[t] * odds[t - 1] + 1)`` from odds 0."""
    odds = b.astype(np.float64)
    if len(odds) > 1:
        first, second = slice(0, -1, 2), slice(1, None, 2)
        scale = 1 / (c[second] * b[first] + 1)
        odds[second] = _scan_odds(
            (a[second] * a[first] + b[second] * c[first]) * scale,
            (a[second] * b[first] + b[second]) * scale,
            (c[second] * a[first] + c[first]) * scale,
        )
        previous = odds[1:-1:2]
        odds[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return odds
