"""A linear-chain conditional random field (CRF) with batched training and decoding.

Each token is a column of feature indices, one per template. Label 0 is the "outside" tag, and every
sequence is implicitly padded with an outside token at both ends.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from leadflow.llm.arrays import group_indices, runs
from leadflow.llm.descent import minimise

OUTSIDE = 0


@dataclass(frozen=True)
class ChainCRF:
    """CRF with emission weights per (feature, label) and transition weights per (label, next label)."""

    emission: np.ndarray
    transition: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score of each label for each token."""
        total = self.emission.take(features[0], axis=0)
        for template in features[1:]:
            total += self.emission.take(template, axis=0)
        return total

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for all sequences.

        If a token's "outside" score leads by more than any two transitions can offset, an optimal path
        labels it outside. Splitting there is exact and gives Viterbi many short chains instead of a few long ones.
        """
        scores = self.scores(features)
        transition = self.transition
        max_gain = (transition - transition[:, [OUTSIDE]]).max(axis=0) + (
            transition - transition[OUTSIDE]
        ).max(axis=1)
        candidates = np.flatnonzero(
            (scores + max_gain > scores[:, [OUTSIDE]]).any(axis=1)
        )
        starts, lengths = runs(
            candidates - np.arange(len(candidates)),
            group_indices(np.diff(offsets))[candidates],
        )
        labels = np.full(len(scores), OUTSIDE)
        labels[candidates] = viterbi(
            scores[candidates], transition, _time_steps(starts, lengths)
        )
        return labels


def viterbi(
    scores: np.ndarray, transition: np.ndarray, steps: list[np.ndarray]
) -> np.ndarray:
    """Run Viterbi decoding on a batch of sequences; ties resolve to the lower label."""
    best_scores = scores + transition[OUTSIDE]
    backpointers = np.zeros(scores.shape, np.int16)
    for prev_tokens, tokens in pairwise(steps):
        path_scores = best_scores[prev_tokens[: len(tokens)], :, None] + transition
        backpointers[tokens], best_scores[tokens] = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + scores[tokens],
        )

    labels = (best_scores + transition[:, OUTSIDE]).argmax(axis=1)
    for tokens in reversed(steps[1:]):
        labels[tokens - 1] = backpointers[tokens, labels[tokens]]
    return labels


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    n_labels: int,
    l2_penalty: float = 0.02,
    iterations: int = 60,
) -> ChainCRF:
    """Fit a CRF by maximising the log-likelihood of ``labels`` minus ``l2_penalty / 2 * ||weights||^2``."""
    steps = _time_steps(offsets[:-1], np.diff(offsets))
    first_tokens = offsets[:-1][np.diff(offsets) > 0]
    last_tokens = offsets[1:][np.diff(offsets) > 0] - 1
    next_labels = np.roll(labels, -1)
    next_labels[last_tokens] = OUTSIDE
    observed_transitions = np.zeros((n_labels, n_labels))
    np.add.at(observed_transitions, (labels, next_labels), 1)
    np.add.at(observed_transitions[OUTSIDE], labels[first_tokens], 1)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        model = ChainCRF(weights[:n_features], weights[n_features:])
        residuals, expected_transitions = _expected_counts(
            model.scores(features), model.transition, steps
        )
        expected_transitions[OUTSIDE] += residuals[first_tokens].sum(axis=0)
        expected_transitions[:, OUTSIDE] += residuals[last_tokens].sum(axis=0)
        residuals[np.arange(len(labels)), labels] -= 1
        emission_grads = [
            np.bincount(features.ravel(), np.tile(col, len(features)), n_features)
            for col in residuals.T
        ]
        return (
            np.vstack(
                [
                    np.column_stack(emission_grads),
                    expected_transitions - observed_transitions,
                ]
            )
            + l2_penalty * weights
        )

    weights = minimise(
        compute_gradient,
        np.zeros((n_features + n_labels, n_labels)),
        iterations,
        rate=0.25,
    ).astype(np.float32)
    return ChainCRF(weights[:n_features], weights[n_features:])


def _time_steps(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return token indices per time step, longest sequence first so the active sequences always form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        starts[order[:count]] + position for position, count in enumerate(active_counts)
    ]


def _expected_counts(
    scores: np.ndarray, transition: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get per-token label marginals and expected within-sequence transition counts."""
    exp_emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_trans = np.exp(transition)

    def normalise_rows(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    alpha = normalise_rows(exp_emit * exp_trans[OUTSIDE])
    beta = np.tile(exp_trans[:, OUTSIDE], (len(exp_emit), 1))
    for tokens in steps[1:]:
        alpha[tokens] = normalise_rows(alpha[tokens - 1] @ exp_trans * exp_emit[tokens])
    pair_weights = np.zeros_like(exp_trans)
    for tokens in reversed(steps[1:]):
        weighted_beta = exp_emit[tokens] * beta[tokens]
        prev_beta = weighted_beta @ exp_trans.T
        pair_weights += (
            alpha[tokens - 1]
            / (alpha[tokens - 1] * prev_beta).sum(axis=1, keepdims=True)
        ).T @ weighted_beta
        beta[tokens - 1] = normalise_rows(prev_beta)
    return normalise_rows(alpha * beta), pair_weights * exp_trans
