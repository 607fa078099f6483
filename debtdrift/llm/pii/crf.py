"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A path through a sequence is a chain of labelled segments. Its score is the sum of the segment-level
feature weights and the label transition weights. Label 0 marks a single token outside any entity.
Sequences are processed in batches, one token position at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18

_LEARNING_RATE = 0.4


class Lattice(NamedTuple):
    """Candidate segments between numbered token boundaries.

    Sequence ``n`` spans boundaries ``firsts[n]`` to ``lasts[n]``. Sequences never share a boundary.
    """

    firsts: np.ndarray
    lasts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_entity: np.ndarray
    entity_features: np.ndarray

    def sequence_of(self, boundaries: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lasts, boundaries)

    def where(self, mask: np.ndarray) -> "Lattice":
        segments = (self.starts[mask], self.ends[mask], self.is_entity[mask])
        features = self.entity_features[mask[self.is_entity]]
        return Lattice(self.firsts, self.lasts, *segments, features)


class _PathScores(NamedTuple):
    """Scores per boundary and label, before (``arriving``) and after (``leaving``) a transition."""

    arriving: np.ndarray
    leaving: np.ndarray
    steps: list[np.ndarray]


class SemiMarkovCrf(NamedTuple):
    """A CRF with ``weights`` per feature and entity label, and the transition matrix ``moves``."""

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Lattice, np.ndarray]],
        num_entity_labels: int,
        epochs: int,
    ) -> "SemiMarkovCrf":
        """Maximize the likelihood of the gold paths with AdaGrad.

        Each batch pairs a lattice with its segment labels, using -1 for segments off the gold path.
        """
        model = cls(
            np.zeros((1 << FEATURE_BITS, num_entity_labels), np.float32),
            np.zeros((num_entity_labels + 1, num_entity_labels + 1)),
        )
        weight_accum, transition_accum = (np.full_like(param, 0.01) for param in model)
        for lattice, gold_labels in list(batches) * epochs:
            segment_grad, transition_grad = model.gradients(lattice, gold_labels)
            feature_ids, inverse = np.unique(
                lattice.entity_features, return_inverse=True
            )
            entity_grad = segment_grad[lattice.is_entity, 1:].T
            feature_grad = entity_grad.repeat(lattice.entity_features.shape[1], axis=1)
            weight_grad = np.stack(
                [np.bincount(inverse.ravel(), row) for row in feature_grad], axis=1
            )
            weight_accum[feature_ids] += weight_grad**2
            transition_accum += transition_grad**2
            model.weights[feature_ids] += (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[feature_ids])
            )
            model.moves[:] += (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
            )
        return model

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Return the score of each segment under each label."""
        scores = np.full((len(lattice.starts), len(self.moves)), -np.inf)
        scores[~lattice.is_entity, 0] = 0
        scores[lattice.is_entity, 1:] = sum(
            self.weights[ids] for ids in lattice.entity_features.T
        )
        return scores

    def decode(self, lattice: Lattice) -> np.ndarray:
        """Return the label of each segment on its sequence's Viterbi path, and -1 for the rest."""
        scores = self.scores(lattice)
        viterbi = self._sweep(lattice, scores, np.maximum, backwards=False)
        predictions = np.full(len(scores), -1)
        prev_labels = np.full(len(viterbi.arriving), -1)

        def backtrack(boundaries: np.ndarray, next_labels: np.ndarray) -> None:
            candidate_scores = viterbi.arriving[boundaries] + self.moves.T[next_labels]
            prev_labels[boundaries] = candidate_scores.argmax(axis=1)

        backtrack(lattice.lasts, np.zeros_like(lattice.lasts))
        for step in reversed(viterbi.steps):
            step = step[prev_labels[lattice.ends[step]] >= 0]
            starts = lattice.starts[step]
            ends = lattice.ends[step]
            labels = prev_labels[ends]
            path_scores = viterbi.leaving[starts, labels] + scores[step, labels]
            tied_idx = np.flatnonzero(path_scores == viterbi.arriving[ends, labels])
            best_idx = tied_idx[np.diff(ends[tied_idx], prepend=-1) != 0]
            predictions[step[best_idx]] = labels[best_idx]
            backtrack(starts[best_idx], labels[best_idx])
        return predictions

    def gradients(
        self, lattice: Lattice, gold_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts for each labelled segment and each transition."""
        scores = self.scores(lattice)
        on_path = gold_labels >= 0
        segment_counts, transition_counts = self.expected_counts(lattice, scores)
        gold_scores = np.where(
            np.arange(len(self.moves)) == gold_labels[on_path, None], 0, -np.inf
        )
        gold_segments, gold_transitions = self.expected_counts(
            lattice.where(on_path), gold_scores
        )
        segment_counts[on_path] -= gold_segments
        return -segment_counts, gold_transitions - transition_counts

    def expected_counts(
        self, lattice: Lattice, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each labelled segment's marginal probability and expected transition counts."""
        alpha = self._sweep(lattice, scores, np.logaddexp, backwards=False)
        beta = self._sweep(lattice, scores, np.logaddexp, backwards=True)
        boundaries = np.arange(len(alpha.leaving))
        log_z = alpha.leaving[lattice.lasts, :1][lattice.sequence_of(boundaries)]
        segment_logp = (
            (alpha.leaving - log_z)[lattice.starts]
            + scores
            + beta.leaving[lattice.ends]
        )
        transition_logp = (
            (alpha.arriving - log_z)[:, :, None]
            + self.moves
            + beta.arriving[:, None, :]
        )
        return np.exp(segment_logp), np.exp(transition_logp).sum(axis=0)

    def _sweep(
        self,
        lattice: Lattice,
        scores: np.ndarray,
        reducer: np.ufunc,
        *,
        backwards: bool
    ) -> _PathScores:
        origins = lattice.firsts
        src = lattice.starts
        dst = lattice.ends
        transitions = self.moves
        if backwards:
            origins, src, dst, transitions = lattice.lasts, dst, src, transitions.T
        depths = np.abs(dst - origins[lattice.sequence_of(dst)])
        order = np.lexsort((dst, depths))
        steps = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)

        incoming, outgoing = np.full(
            (2, lattice.lasts[-1] + 1, len(transitions)), -np.inf
        )
        incoming[origins, 0], outgoing[origins] = 0, transitions[0]
        for step in steps:
            group_starts = np.flatnonzero(np.diff(dst[step], prepend=-1))
            targets = dst[step[group_starts]]
            incoming[targets] = reducer.reduceat(
                outgoing[src[step]] + scores[step], group_starts
            )
            outgoing[targets] = _apply_transitions(
                incoming[targets], transitions, reducer
            )
        return _PathScores(incoming, outgoing, steps)


def _apply_transitions(
    incoming: np.ndarray, transitions: np.ndarray, reducer: np.ufunc
) -> np.ndarray:
    """Reduce over previous labels for each next label. Log-sum-exp uses a matrix product."""
    if reducer is np.maximum:
        return (incoming.T[:, :, None] + transitions[:, None, :]).max(axis=0)
    max_scores = np.nan_to_num(incoming.max(axis=1, keepdims=True), neginf=0)
    with np.errstate(divide="ignore"):
        return max_scores + np.log(np.exp(incoming - max_scores) @ np.exp(transitions))
