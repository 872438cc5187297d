"""Hyperparameter search that suggests each trial from the scores of previous trials."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

Parameters = Mapping[str, float]

_GOOD_TRIAL_FRACTION = 0.25
_N_CANDIDATES = 64
_MAX_BANDWIDTH = 0.2


@dataclass(frozen=True)
class Range:
    """The inclusive range of a parameter, on a ``uniform``, ``log`` or ``integer`` scale."""

    low: float
    high: float
    scale: str = "uniform"

    def value_at(self, position: float) -> float:
        """Map a normalised position in [0, 1] to a parameter value."""
        if self.scale == "log":
            value = self.low * (self.high / self.low) ** position
        elif self.scale == "integer":
            value = math.floor(self.low + position * (self.high - self.low + 1))
        else:
            value = self.low + position * (self.high - self.low)
        return min(max(value, self.low), self.high)

    def position_of(self, value: float) -> float:
        """Map a parameter value to its normalised position; the inverse of :meth:`value_at`."""
        if self.scale == "log":
            return math.log(value / self.low) / math.log(self.high / self.low)
        if self.scale == "integer":
            return (value - self.low + 0.5) / (self.high - self.low + 1)
        return (value - self.low) / (self.high - self.low)


# Ranges of the boosting hyperparameters recorded in the search log.
SEARCH_SPACE = {
    "learning_rate": Range(0.01, 1.0, "log"),
    "scale_pos_weight": Range(1e-6, 10_000.0, "log"),
    "subsample": Range(0.01, 1.0),
    "colsample_bytree": Range(0.01, 1.0),
    "max_depth": Range(2, 9, "integer"),
    "min_child_samples": Range(1, 50, "integer"),
    "random_state": Range(2000, 3000, "integer"),
    "num_leaves": Range(16, 128, "integer"),
    "subsample_freq": Range(0, 10, "integer"),
    "min_child_weight": Range(0.01, 100.0, "log"),
    "reg_alpha": Range(1e-6, 0.2, "log"),
    "reg_lambda": Range(1e-6, 0.2, "log"),
    "min_split_gain": Range(1e-5, 0.1, "log"),
}


def suggest_parameters(
    space: Mapping[str, Range],
    history: Sequence[tuple[Parameters, float | None]],
    n_random: int,
    seed: int,
) -> dict[str, float]:
    """Suggest parameters for the next trial, given a ``history`` of (parameters, score) pairs.

    The first ``n_random`` trials are random. Later ones use the tree-structured Parzen estimator (TPE) of
    Bergstra et al. (2011): sample candidates near the best trials and pick the one with the highest density
    ratio of good to bad trials. The RNG state depends only on the seed and the trial number,
    so a resumed search produces the same trials as an uninterrupted one.
    """
    rng = np.random.default_rng([seed, len(history)])
    scored_trials = sorted(
        (trial for trial in history if trial[1] is not None),
        key=lambda trial: -trial[1],
    )
    if len(history) < n_random or len(scored_trials) < 2:
        point = rng.random(len(space))
    else:
        points = np.array(
            [
                [space[name].position_of(params[name]) for name in space]
                for params, _ in scored_trials
            ]
        )
        good_points, bad_points = np.split(
            points, [math.ceil(_GOOD_TRIAL_FRACTION * len(points))]
        )
        centres = good_points[rng.integers(len(good_points), size=_N_CANDIDATES)]
        candidates = np.clip(rng.normal(centres, _kernel_bandwidth(good_points)), 0, 1)
        point = candidates[
            np.argmax(
                _density(candidates, good_points) / _density(candidates, bad_points)
            )
        ]
    return {
        name: bounds.value_at(float(position))
        for (name, bounds), position in zip(space.items(), point)
    }


def _kernel_bandwidth(points: np.ndarray) -> float:
    """Compute the bandwidth using Scott's rule; it shrinks as the number of points grows."""
    n_points, n_dimensions = points.shape
    return _MAX_BANDWIDTH * n_points ** (-1 / (n_dimensions + 4))


def _density(candidates: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Evaluate a Gaussian kernel density estimate, mixed with a uniform prior, at each candidate."""
    bandwidth = _kernel_bandwidth(points)
    distances = (candidates[:, None, :] - points[None, :, :]) / bandwidth
    kernels = np.prod(
        np.exp(-(distances**2) / 2) / (bandwidth * math.sqrt(2 * math.pi)), axis=2
    )
    return (kernels.sum(axis=1) + 1) / (len(points) + 1)
