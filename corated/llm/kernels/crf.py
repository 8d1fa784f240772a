"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.3
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class ChainModel:
    """A binary CRF with emission scores ``features @ weights`` for label 1 and transition scores ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties go to label 1."""
        if not len(features):
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        first_emission, *emissions = (features @ self.weights).tolist()
        best_0 = 0.0
        best_1 = first_emission
        backpointers = []
        for emission in emissions:
            backpointers.append(
                (
                    best_1 + trans_10 >= best_0 + trans_00,
                    best_1 + trans_11 >= best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + emission,
            )
        labels = [best_1 >= best_0]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]

    def marginals(
        self, features: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-position probability of label 1 and the expected transition counts for padded sequences."""
        probs = 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))
        emissions = np.stack([1 - probs, probs], axis=-1)
        transition_potentials = np.exp(self.transitions)
        forward = emissions.copy()
        for step in range(1, len(forward)):
            forward[step] *= forward[step - 1] @ transition_potentials
            forward[step] /= _sum_pairs(forward[step])
        posterior = forward.copy()
        expected_counts = np.zeros((2, 2))
        for step in range(len(forward) - 1, 0, -1):
            ratio = (
                posterior[step]
                / (forward[step - 1] @ transition_potentials)
                * mask[step, :, None]
            )
            expected_counts += transition_potentials * (forward[step - 1].T @ ratio)
            posterior[step - 1] *= np.where(
                mask[step, :, None], ratio @ transition_potentials.T, 1
            )
        return posterior[..., 1] * mask, expected_counts

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        mask: np.ndarray,
        penalty: float = 0.1,
        iterations: int = 200,
    ) -> ChainModel:
        """Maximise the L2-penalised log-likelihood with Adam. Arrays are padded and indexed by (position, sequence)."""
        transition_codes = (2 * labels[:-1] + labels[1:])[mask[1:]]
        observed_counts = np.bincount(transition_codes, minlength=4).reshape(2, 2)
        parameters, first_moment, second_moment = np.zeros((3, features.shape[-1] + 4))
        model = cls(parameters[:-4], parameters[-4:].reshape(2, 2))
        for iteration in range(iterations):
            probs, expected_counts = model.marginals(features, mask)
            gradient = np.append(
                np.tensordot(labels * mask - probs, features),
                observed_counts - expected_counts,
            )
            gradient -= penalty * parameters
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
            parameters += (
                _LEARNING_RATE
                * (1 - iteration / iterations)
                * first_moment
                / (np.sqrt(second_moment) + 1e-9)
            )
        return model


def _sum_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs[:, :1] + pairs[:, 1:]
