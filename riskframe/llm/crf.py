"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from riskframe.llm.words import lengths_to_offsets


@dataclass(frozen=True)
class Chain:
    """A sequence of items, each with its features, incoming edge type (0 or 1) and, for training, its label."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]
    labels: Sequence[bool] = ()


@dataclass(frozen=True)
class ChainModel:
    """Feature ``weights`` for the positive label, and transition scores as ``transitions[edge][previous][current]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Unknown features have zero weight."""
        false_score = 0.0
        true_score = 0.0
        backpointers = []
        for features, edge in zip(chain.features, chain.edges):
            (false_to_false, false_to_true), (true_to_false, true_to_true) = (
                self.transitions[edge] if backpointers else ((0, 0), (0, 0))
            )
            to_false = false_score + false_to_false, true_score + true_to_false
            to_true = false_score + false_to_true, true_score + true_to_true
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            false_score = max(to_false)
            true_score = max(to_true) + sum(
                map(self.weights.get, features, repeat(0.0))
            )
        labels = [true_score > false_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


def fit_chain_model(
    chains: Sequence[Chain], l2_penalty: float = 1.0, n_steps: int = 150
) -> ChainModel:
    """Fit a CRF to labelled chains by maximising the L2-regularised conditional log-likelihood with Adam."""
    vocab: dict[str, int] = {}
    items = [features for chain in chains for features in chain.features]
    feature_ids = np.array(
        [vocab.setdefault(name, len(vocab)) for features in items for name in features],
        np.int64,
    )
    item_ids = np.repeat(np.arange(len(items)), [len(features) for features in items])
    edges = np.array([edge for chain in chains for edge in chain.edges], np.int64)
    labels = np.array([label for chain in chains for label in chain.labels], np.int64)
    lengths = np.array([len(chain.labels) for chain in chains], np.int64)
    ids_by_position = [
        lengths_to_offsets(lengths)[:-1][lengths > pos] + pos
        for pos in range(1, lengths.max(initial=0))
    ]
    non_initial_ids = np.concatenate([np.empty(0, np.int64), *ids_by_position])
    observed_pairs = np.eye(4)[
        2 * labels[non_initial_ids - 1] + labels[non_initial_ids]
    ]

    parameters, mean, variance = np.zeros((3, len(vocab) + 8))
    for step in range(1, n_steps + 1):
        emissions = np.bincount(item_ids, parameters[feature_ids], len(items))
        true_probs, pair_probs = marginals(
            emissions, parameters[-8:].reshape(2, 2, 2)[edges], ids_by_position
        )
        weight_grad = np.bincount(
            feature_ids, (labels - true_probs)[item_ids], len(vocab)
        )
        transition_grad = np.eye(2)[edges[non_initial_ids]].T @ (
            observed_pairs - pair_probs[non_initial_ids].reshape(-1, 4)
        )
        gradient = np.append(weight_grad, transition_grad) - l2_penalty * parameters
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.9 * variance + 0.1 * gradient**2
        parameters += 0.3 * (1 - step / n_steps) * mean / (np.sqrt(variance) + 1e-8)
    return ChainModel(
        dict(zip(vocab, parameters.tolist())), parameters[-8:].reshape(2, 2, 2).tolist()
    )


def marginals(
    emissions: np.ndarray,
    transitions: np.ndarray,
    ids_by_position: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on a batch of chains; ``ids_by_position[k]`` indexes the items at position ``k + 1``.

    Returns each item's marginal probability of being true, and the pairwise label marginals of its incoming edge.
    """
    odds = np.column_stack(
        [np.ones(len(emissions)), np.exp(np.clip(emissions, -100, 100))]
    )
    factors = np.exp(transitions)
    forward = _normalise_rows(odds)
    backward = np.ones_like(odds)
    for ids in ids_by_position:
        forward[ids] = _normalise_rows(
            np.einsum("ni,nij->nj", forward[ids - 1], factors[ids]) * odds[ids]
        )
    for ids in reversed(ids_by_position):
        backward[ids - 1] = _normalise_rows(
            np.einsum("nij,nj->ni", factors[ids], odds[ids] * backward[ids])
        )
    pairs = (
        np.roll(forward, 1, axis=0)[:, :, None]
        * factors
        * (odds * backward)[:, None, :]
    )
    return _normalise_rows(forward * backward)[:, 1], _normalise_rows(
        pairs.reshape(-1, 4)
    ).reshape(-1, 2, 2)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))
