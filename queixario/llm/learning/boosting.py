"""Gradient-boosted trees for binary classification (Friedman, 2001), and isotonic calibration of their output."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node `k` has children `2k` and `2k + 1`; the root is 1.

    A sample goes to the right child when its feature value exceeds the split threshold in `cuts`.
    """

    prior: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> "BoostedTrees":
        """Fit the trees with Newton steps on the logistic loss, using feature quantiles as split candidates."""
        edges = np.quantile(
            samples, np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1), axis=0, method="lower"
        ).T
        bins = np.column_stack(
            [
                np.searchsorted(thresholds, values)
                for thresholds, values in zip(edges, samples.T)
            ]
        )
        edges = np.column_stack([edges, np.full(len(edges), np.inf)])

        shape = num_trees, 2**depth
        prior = np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))
        model = cls(
            prior, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
        )
        margins = np.full(len(samples), prior)
        row_ids = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            model.features, model.cuts, model.leaves
        ):
            predicted = 1 / (1 + np.exp(-margins))
            residuals = labels - predicted
            hessians = predicted * (1 - predicted)
            nodes = np.zeros(len(samples), np.int64)
            for width in 2 ** np.arange(depth):
                split_features, split_bins = _find_best_splits(
                    bins, nodes, width, residuals, hessians
                )
                features[width : 2 * width], thresholds[width : 2 * width] = (
                    split_features,
                    edges[split_features, split_bins],
                )
                nodes = 2 * nodes + (
                    bins[row_ids, split_features[nodes]] > split_bins[nodes]
                )
            steps = np.bincount(nodes, residuals, len(leaves)) / (
                np.bincount(nodes, hessians, len(leaves)) + _L2_PENALTY
            )
            leaves[:] = learning_rate * steps
            margins += leaves[nodes]
        return model

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        num_trees, num_leaves = self.leaves.shape
        tree_ids = np.arange(num_trees)
        row_ids = np.arange(len(samples))[:, None]
        nodes = np.ones((len(samples), num_trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                samples[row_ids, self.features[tree_ids, nodes]]
                > self.cuts[tree_ids, nodes]
            )
        return 1 / (
            1
            + np.exp(
                -self.prior - self.leaves[tree_ids, nodes - num_leaves].sum(axis=1)
            )
        )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and highest left-child bin per node of a level. The final bin means no split."""
    histogram_indices = [nodes * _NUM_BINS + column for column in bins.T]

    def cumulative_histogram(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, width * _NUM_BINS).reshape(width, _NUM_BINS)
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    residual_sums = cumulative_histogram(residuals)
    hessian_sums = cumulative_histogram(hessians)
    counts = cumulative_histogram(None)
    gain = residual_sums**2 / (hessian_sums + _L2_PENALTY)
    gain += (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _L2_PENALTY
    )
    gain[..., :-1][
        np.minimum(counts, counts[..., -1:] - counts)[..., :-1] < _MIN_LEAF_ROWS
    ] = -np.inf
    return np.divmod(gain.reshape(width, -1).argmax(axis=1), _NUM_BINS)


@dataclass(frozen=True)
class IsotonicCalibration:
    """A non-decreasing, piecewise linear map from model scores to the observed positive rate."""

    scores: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "IsotonicCalibration":
        """Fit with the pool adjacent violators algorithm. Use scores from a model not trained on these labels."""
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        pools: list[tuple[float, float, float, int]] = []
        for score, positives, size in zip(
            unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            min_score = score
            while pools and pools[-1][2] * size >= positives * pools[-1][3]:
                min_score, _, prev_positives, prev_size = pools.pop()
                positives = positives + prev_positives
                size = size + prev_size
            pools.append((min_score, score, positives, size))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.rates)
