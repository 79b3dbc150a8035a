"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_STEPS, _STEP_SIZE = 120, 0.15
# L2 penalty (Gaussian prior) weight, relative to the log-likelihood summed over all sequences.
_L2 = 0.5


@dataclass(frozen=True)
class LinearChainCRF:
    """Feature weights for label 1, and transition scores indexed by previous and next label."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, sequence: Sequence[Sequence[str]]) -> list[bool]:
        """Viterbi-decode a sequence of feature lists into labels. Ties go to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        get_weight = self.weights.get
        score_0 = score_1 = 0.0
        backpointers = []
        for features in sequence:
            scores_to_0 = (
                (score_0 + trans_00, score_1 + trans_10) if backpointers else (0.0, 0.0)
            )
            scores_to_1 = (
                (score_0 + trans_01, score_1 + trans_11) if backpointers else (0.0, 0.0)
            )
            backpointers.append(
                (scores_to_0[1] >= scores_to_0[0], scores_to_1[1] >= scores_to_1[0])
            )
            score_0 = max(scores_to_0)
            score_1 = max(scores_to_1) + sum(
                [get_weight(name, 0.0) for name in features]
            )
        labels, label = [], score_1 >= score_0
        for backpointer_0, backpointer_1 in reversed(backpointers):
            labels.append(label)
            label = backpointer_1 if label else backpointer_0
        return labels[::-1]


class LabelledSequences:
    """Labelled sequences stored as flat arrays, to vectorise forward-backward across them."""

    def __init__(self, features: pa.Array, labels: pa.Array):
        """Flatten each sequence's feature name lists and labels. Sequences must be non-empty."""
        items = features.flatten()
        encoded_features = items.flatten().dictionary_encode()
        self.names = encoded_features.dictionary.to_pylist()
        self._feature = encoded_features.indices.to_numpy()
        self._item = items.value_parent_indices().to_numpy()
        self._labels = labels.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        lengths = labels.value_lengths().to_numpy()
        starts = lengths.cumsum() - lengths
        # Item indices for each time step after the first.
        self._steps = [
            starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
        ]

    def gradient(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood gradient by forward-backward: weights, then transitions."""
        num_items = len(self._labels)
        margin = np.bincount(self._item, weights[self._feature], num_items).clip(
            -60, 60
        )
        emissions = np.column_stack([np.ones(num_items), np.exp(margin)])
        exp_trans = np.exp(transitions)
        forward = _normalise_pairs(emissions)
        backward = np.ones((num_items, 2))
        for indices in self._steps:
            forward[indices] = _normalise_pairs(
                forward[indices - 1] @ exp_trans * emissions[indices]
            )
        for indices in reversed(self._steps):
            backward[indices - 1] = _normalise_pairs(
                (emissions[indices] * backward[indices]) @ exp_trans.T
            )
        residual = self._labels - _normalise_pairs(forward * backward)[:, 1]

        successors = np.concatenate([np.empty(0, np.int64), *self._steps])
        prefix_scores = forward[successors - 1]
        suffix_scores = (emissions * backward)[successors]
        normaliser = (prefix_scores @ exp_trans * suffix_scores).sum(
            axis=1, keepdims=True
        )
        expected = (prefix_scores / normaliser).T @ suffix_scores * exp_trans
        observed = np.bincount(
            2 * self._labels[successors - 1] + self._labels[successors], minlength=4
        )
        weight_gradient = np.bincount(
            self._feature, residual[self._item], len(self.names)
        )
        return np.concatenate([weight_gradient, observed - expected.ravel()])


def fit_crf(sequences: LabelledSequences) -> LinearChainCRF:
    """Maximise the penalised likelihood with Adam. With no data, the model always predicts 1."""
    params = np.zeros(len(sequences.names) + 4)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        gradient = (
            sequences.gradient(params[:-4], params[-4:].reshape(2, 2)) - _L2 * params
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        params += _STEP_SIZE * (1 - step / (_STEPS + 1)) * direction
    weights = dict(zip(sequences.names, params[:-4].tolist(), strict=True))
    return LinearChainCRF(weights, params[-4:].reshape(2, 2).tolist())


def _normalise_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[:, :1] + pairs[:, 1:])
