"""A linear-chain conditional random field, vectorised across all sequences in a batch.

Each token has a type id, and each type has a few feature ids. A tag's score is the sum of one weight per feature
of each token within ``CONTEXT`` positions, plus a transition weight from the previous tag (Lafferty, McCallum and
Pereira, "Conditional random fields", 2001).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from airledger.llm.arrays import (
    offsets_from_sizes,
    segment_ids_from_offsets,
    concat_ranges,
)

CONTEXT = 3

_OFFSETS = range(-CONTEXT, CONTEXT + 1)
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-4


class Lattice:
    """Sequences packed in time-major order, longest first: all first tokens, then all second tokens, and so on.

    ``type_ids`` and ``bounds`` form a ragged array of row indices into ``features``, whose last row represents the
    padding around a sequence. ``order`` maps each packed position to its original token index.
    """

    def __init__(
        self, type_ids: np.ndarray, bounds: np.ndarray, features: np.ndarray
    ) -> None:
        lengths = np.diff(bounds)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        step_offsets = offsets_from_sizes(batch_sizes)
        sequence_ids = np.argsort(-lengths, kind="stable")[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        self.order = bounds[sequence_ids] + segment_ids_from_offsets(step_offsets)
        self.features = features

        starts = step_offsets.tolist()
        sizes = batch_sizes.tolist()
        self.first_step = slice(0, sizes[0] if sizes else 0)
        self.moves = [
            (slice(prev_start, prev_start + size), slice(curr_start, curr_start + size))
            for prev_start, curr_start, size in zip(starts, starts[1:], sizes[1:])
        ]
        self._spaced = np.full(
            len(type_ids) + CONTEXT * (len(lengths) + 2), len(features) - 1
        )
        self._spaced[
            np.arange(len(type_ids)) + CONTEXT * (segment_ids_from_offsets(bounds) + 1)
        ] = type_ids
        self._windows = self.order + CONTEXT * sequence_ids

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag (rows) at each packed position (columns)."""
        count = len(self._spaced) - 2 * CONTEXT
        scores = np.zeros((count, weights.shape[2]), weights.dtype)
        for shift, type_scores in enumerate(weights[:, self.features].sum(axis=2)):
            scores += type_scores.take(self._spaced[shift : shift + count], axis=0)
        return np.ascontiguousarray(scores.take(self._windows, axis=0).T)

    def weight_slopes(
        self, emission_grads: np.ndarray, feature_count: int
    ) -> np.ndarray:
        weight_grads = np.zeros((len(_OFFSETS), feature_count, len(emission_grads)))
        for shift, offset_grads in enumerate(weight_grads):
            type_ids = self._spaced[self._windows + shift]
            type_grads = np.stack(
                [
                    np.bincount(type_ids, row, len(self.features))
                    for row in emission_grads
                ],
                axis=1,
            )
            np.add.at(offset_grads, self.features, type_grads[:, None])
        return weight_grads


@dataclass(frozen=True)
class Crf:
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, lattice: Lattice) -> np.ndarray:
        """Return the most likely tags in original token order using Viterbi decoding. Ties go to the lower tag id."""
        scores = lattice.emissions(self.weights)
        for prev, curr in lattice.moves:
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        tags = scores.argmax(axis=0)
        for prev, curr in reversed(lattice.moves):
            tags[prev] = (
                scores[:, prev] + self.transitions.take(tags[curr], axis=1)
            ).argmax(axis=0)
        ordered_tags = np.empty(len(tags), np.uint8)
        ordered_tags[lattice.order] = tags
        return ordered_tags

    def loss(self, lattice: Lattice, tags: np.ndarray) -> tuple[float, Crf]:
        """Compute the negative log-likelihood of the tags and its gradient using the forward-backward algorithm."""
        true_tags = tags[lattice.order]
        positions = np.arange(len(tags))
        scores = lattice.emissions(self.weights)
        scores -= scores.max(axis=0)
        exp_scores = np.exp(scores)
        exp_transitions = np.exp(self.transitions)

        forward = exp_scores.copy()
        scales = exp_scores.sum(axis=0)
        forward[:, lattice.first_step] /= scales[lattice.first_step]
        for prev, curr in lattice.moves:
            forward[:, curr] *= exp_transitions.T @ forward[:, prev]
            scales[curr] = forward[:, curr].sum(axis=0)
            forward[:, curr] /= scales[curr]

        backward = np.ones_like(exp_scores)
        expected_counts = np.zeros_like(exp_transitions)
        observed_counts = np.zeros_like(exp_transitions)
        for prev, curr in reversed(lattice.moves):
            message = exp_scores[:, curr] * backward[:, curr] / scales[curr]
            backward[:, prev] = exp_transitions @ message
            expected_counts += exp_transitions * (forward[:, prev] @ message.T)
            np.add.at(observed_counts, (true_tags[prev], true_tags[curr]), 1)

        emission_grads = forward * backward
        emission_grads[true_tags, positions] -= 1
        loss = (
            np.log(scales).sum()
            - scores[true_tags, positions].sum()
            - (observed_counts * self.transitions).sum()
        )
        return loss, Crf(
            lattice.weight_slopes(emission_grads, self.weights.shape[1]),
            expected_counts - observed_counts,
        )


def train(
    lattice: Lattice,
    tags: np.ndarray,
    feature_count: int,
    tag_count: int,
    l2_penalty: float,
) -> Crf:
    """Fit a CRF by maximising the likelihood of the tags with a Gaussian prior (L2 penalty) on the weights."""
    shape = (len(_OFFSETS), feature_count, tag_count)

    def unpack_params(params: np.ndarray) -> Crf:
        return Crf(
            params[tag_count**2 :].reshape(shape),
            params[: tag_count**2].reshape(tag_count, tag_count),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grads = unpack_params(params).loss(lattice, tags)
        return (
            loss + l2_penalty * (params @ params) / 2,
            np.append(grads.transitions, grads.weights) + l2_penalty * params,
        )

    return unpack_params(
        _minimise_lbfgs(objective, np.zeros(tag_count**2 + np.prod(shape))).astype(
            np.float32
        )
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with backtracking line search until the loss converges."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    while grad.any():
        direction, alphas = -grad, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(param_delta @ direction / curvature)
            direction = direction - alphas[-1] * grad_delta
        direction *= (
            history[-1][2] / (history[-1][1] @ history[-1][1])
            if history
            else 1 / np.linalg.norm(grad)
        )
        for (param_delta, grad_delta, curvature), alpha in zip(
            history, reversed(alphas)
        ):
            direction += (alpha - grad_delta @ direction / curvature) * param_delta

        while not (trial := objective(params + direction))[0] <= loss + 1e-4 * (
            grad @ direction
        ):
            direction /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            return params + direction
        history.append((direction, trial[1] - grad, direction @ (trial[1] - grad)))
        params, (loss, grad) = params + direction, trial
    return params
