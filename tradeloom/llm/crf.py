"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np

from tradeloom.llm.fitting import minimise, sigmoid


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF that scores ``features @ weights`` per true label and ``transitions[a, b]`` per a-to-b transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, emissions: list[float]) -> list[bool]:
        """Viterbi-decode one sequence from its emission scores (``features @ weights``). Ties resolve to true."""
        if not emissions:
            return []
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        false_score, true_score = 0.0, emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            scores_to_false = (false_score + false_to_false, true_score + true_to_false)
            scores_to_true = (false_score + false_to_true, true_score + true_to_true)
            backpointers.append(
                (
                    scores_to_false[1] >= scores_to_false[0],
                    scores_to_true[1] >= scores_to_true[0],
                )
            )
            false_score = max(scores_to_false)
            true_score = max(scores_to_true) + emission
        labels = [true_score >= false_score]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def fit_crf(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1, steps: int = 150
) -> LinearChainCRF:
    """Maximise the L2-regularised conditional log-likelihood.

    ``features`` has shape (sequences, positions, features) and ``labels`` has shape (sequences, positions).
    """
    n_features = features.shape[2]
    flat_features = features.reshape(-1, n_features)
    observed_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            parameters[:n_features], parameters[n_features:].reshape(2, 2)
        )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        marginals, expected_counts = forward_backward(build_model(parameters), features)
        grad = np.concatenate(
            [
                (marginals - labels).ravel() @ flat_features,
                expected_counts.ravel() - observed_counts,
            ]
        )
        return (grad + l2_penalty * parameters) / labels.size

    return build_model(minimise(compute_gradient, n_features + 4, steps, rate=0.5))


def forward_backward(
    model: LinearChainCRF, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of a true label at each position, and the expected count of each transition."""
    unary_probs = sigmoid(np.clip(features @ model.weights, -30, 30)).T
    emissions = np.stack([1 - unary_probs, unary_probs], axis=1)
    transition_potentials = np.exp(model.transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for t in range(1, len(emissions)):
        forward[t] *= transition_potentials.T @ forward[t - 1]
        forward[t] /= forward[t].sum(axis=0)
        backward[-t - 1] = transition_potentials @ (emissions[-t] * backward[-t])
        backward[-t - 1] /= backward[-t - 1].sum(axis=0)
    marginals = forward * backward
    pair_marginals = (
        forward[:-1, :, None]
        * transition_potentials[:, :, None]
        * (emissions * backward)[1:, None]
    )
    pair_marginals /= pair_marginals.sum(axis=(1, 2), keepdims=True)
    return (marginals[:, 1] / marginals.sum(axis=1)).T, pair_marginals.sum(axis=(0, 3))
