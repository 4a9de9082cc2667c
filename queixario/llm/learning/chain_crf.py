"""A linear-chain conditional random field (CRF) with two labels, good and bad (Lafferty et al., 2001).

Only whole chains are labelled, so item labels are latent. The CRF is trained so that the weighted mean
of the item marginals predicts the chain's label. The gradient of the loss on the marginals is estimated
by rerunning forward-backward on slightly perturbed potentials (Domke, NeurIPS 2010).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from queixario.llm.batches.arrays import ragged_indices, group_indices, iter_rows

_TRAINING_STEPS = 80
_L2_PENALTY = 1e-4
_PERTURBATION = 1e-5
# Keeps one mislabelled chain from dominating the loss.
_LABEL_NOISE = 0.005
_MAX_Z_SCORE = 6.0
_MAX_COUPLING = 8.0


@dataclass(frozen=True)
class Chains:
    """A batch of non-empty chains with offsets in `bounds`. Each item has a feature row and a positive weight."""

    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """Item indices grouped by position within their chain, starting at the second position."""
        return list(iter_rows(*group_indices(ragged_indices(np.diff(self.bounds))[1])))[
            1:
        ]

    @cached_property
    def follows(self) -> np.ndarray:
        """Mask over all items except the first in the batch: true if the previous item is in the same chain."""
        return ragged_indices(np.diff(self.bounds))[1][1:] > 0

    @cached_property
    def shares(self) -> np.ndarray:
        return self.weights / np.repeat(
            np.add.reduceat(self.weights, self.bounds[:-1]), np.diff(self.bounds)
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * self.shares, self.bounds[:-1])


@dataclass(frozen=True)
class ChainCrf:
    """A fitted binary linear-chain CRF.

    `coefficients` has one column each for the features of the previous, current and next item. Together
    they give the item's log odds of being good. `coupling` is the reward for adjacent items with equal labels.
    """

    centre: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray
    coupling: float

    @classmethod
    def fit(cls, chains: Chains, labels: np.ndarray) -> "ChainCrf":
        """Minimise the cross-entropy of the chain scores with resilient backpropagation (Rprop)."""
        mean = chains.features.mean(axis=0)
        std = np.maximum(chains.features.std(axis=0), 0.01)
        inputs = _standardise(chains.features, mean, std)
        params = np.zeros(3 * inputs.shape[1] + 1)
        step_sizes = np.full(len(params), 0.02)
        prev_gradient = np.zeros(len(params))
        for _ in range(_TRAINING_STEPS):
            gradient = (
                _gradient(
                    chains, inputs, labels, params[:-1].reshape(-1, 3), params[-1]
                )
                + _L2_PENALTY * params
            )
            sign_changed = gradient * prev_gradient < 0
            step_sizes = np.minimum(
                step_sizes
                * np.where(sign_changed, 0.5, np.where(prev_gradient == 0, 1.0, 1.2)),
                0.2,
            )
            prev_gradient = np.where(sign_changed, 0, gradient)
            params -= step_sizes * np.sign(prev_gradient)
            params[-1] = np.clip(params[-1], 0, _MAX_COUPLING)
        return cls(mean, std, params[:-1].reshape(-1, 3), params[-1])

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the probability that each item is good, given its whole chain."""
        inputs = _standardise(chains.features, self.centre, self.spread)
        return forward_backward(
            chains, _log_odds(chains, inputs, self.coefficients), self.coupling
        )[0]


def forward_backward(
    chains: Chains, log_odds: np.ndarray, coupling: float
) -> tuple[np.ndarray, float]:
    """Return each item's marginal P(good) and the expected number of adjacent pairs with equal labels."""
    tanh_coupling = np.tanh(coupling / 2)

    def message(belief: np.ndarray) -> np.ndarray:
        return 2 * np.arctanh(tanh_coupling * np.tanh(belief / 2))

    forward = log_odds.copy()
    backward = log_odds.copy()
    for indices in chains.steps:
        forward[indices] += message(forward[indices - 1])
    for indices in reversed(chains.steps):
        backward[indices - 1] += message(backward[indices])

    belief_products = (np.tanh(forward[:-1] / 2) * np.tanh(backward[1:] / 2))[
        chains.follows
    ]
    agreements = (
        np.sum(
            1
            + (tanh_coupling + belief_products) / (1 + tanh_coupling * belief_products)
        )
        / 2
    )
    return (1 + np.tanh((forward + backward - log_odds) / 2)) / 2, agreements


def _standardise(features: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    scaled = np.clip((features - mean) / std, -_MAX_Z_SCORE, _MAX_Z_SCORE)
    return np.column_stack([scaled, np.ones(len(features))])


def _log_odds(
    chains: Chains, inputs: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    prev_terms, log_odds, next_terms = coefficients.T @ inputs.T
    log_odds[1:] += prev_terms[:-1] * chains.follows
    log_odds[:-1] += next_terms[1:] * chains.follows
    return log_odds


def _gradient(
    chains: Chains,
    inputs: np.ndarray,
    labels: np.ndarray,
    coefficients: np.ndarray,
    coupling: float,
) -> np.ndarray:
    log_odds = _log_odds(chains, inputs, coefficients)
    marginals, agreements = forward_backward(chains, log_odds, coupling)
    scores = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * chains.mean(marginals)
    grad_scores = (scores - labels) / (scores * (1 - scores))
    grad_marginals = np.repeat(grad_scores, np.diff(chains.bounds)) * chains.shares

    perturbed_marginals, perturbed_agreements = forward_backward(
        chains, log_odds + _PERTURBATION * grad_marginals, coupling
    )
    grad_terms = np.zeros((len(log_odds), 3))
    grad_terms[:, 1] = perturbed_marginals - marginals
    grad_terms[:-1, 0] = grad_terms[1:, 1] * chains.follows
    grad_terms[1:, 2] = grad_terms[:-1, 1] * chains.follows
    return np.append(inputs.T @ grad_terms, perturbed_agreements - agreements) / (
        _PERTURBATION * len(scores)
    )
