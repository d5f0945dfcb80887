"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004), vectorized over batches of token sequences.

A labelling splits a sequence into segments. Each segment is either one token with label 0 ("outside") or an
entity of up to `max_tokens` tokens, scored by span-level features. Transitions score pairs of adjacent labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sunward.llm import arrays

_LOG_ZERO = -1e30
_ENDS_PER_CHUNK = 4096
# Gradient updates skip candidates whose posterior is within this distance of the ground truth.
_PRUNING_THRESHOLD = 1e-3
# Upper bound on the float32 rounding error when summing a candidate's weights.
_ROUNDING_TOLERANCE = 1e-2


class Candidates(NamedTuple):
    """Candidate entities, each with an index into a given array of end tokens, a length in tokens, and features."""

    end: np.ndarray
    length: np.ndarray
    features: np.ndarray

    def take(self, indexer: np.ndarray) -> Candidates:
        return Candidates(*(values[..., indexer] for values in self))

    @classmethod
    def joined(cls, chunks: Iterable[Candidates]) -> Candidates:
        return cls(*(np.concatenate(values, axis=-1) for values in zip(*chunks)))


class Entities(NamedTuple):
    last: np.ndarray
    length: np.ndarray
    label: np.ndarray


CandidateGenerator = Callable[[np.ndarray], Candidates]


def _logsumexp(scores: np.ndarray) -> np.ndarray:
    max_scores = scores.max(axis=1)
    return max_scores + np.log(
        np.exp(np.maximum(scores - max_scores[:, None], -50)).sum(axis=1)
    )


def _scores_to_probabilities(
    scores: np.ndarray, log_normalizer: np.ndarray
) -> np.ndarray:
    return np.exp(np.clip(scores - log_normalizer[:, None], -50, 0))


class SemiCRF:
    def __init__(self, n_labels: int, max_tokens: int, n_features: int):
        self.max_tokens = max_tokens
        self.weights = np.zeros((n_features, n_labels - 1), np.float32)
        self.transitions = np.zeros((n_labels, n_labels))
        # Initialize with a low prior probability for entities.
        self.transitions[:, 1:] = -8

    def scores(self, candidates: Candidates, n_ends: int) -> np.ndarray:
        """Return segment scores indexed by [last token, length - 1, label]."""
        scores = np.full((n_ends, self.max_tokens, len(self.transitions)), _LOG_ZERO)
        scores[:, 0, 0] = 0
        scores[candidates.end, candidates.length - 1, 1:] = self._entity_scores(
            candidates
        )
        return scores

    def _entity_scores(self, candidates: Candidates) -> np.ndarray:
        return sum(
            self.weights.take(feature_ids, axis=0)
            for feature_ids in candidates.features
        )

    def hurdles(self) -> np.ndarray:
        """Return the score thresholds for pruning entities, indexed by [length - 1, label - 1].

        An entity below its threshold cannot be in an optimal labelling, because labelling its tokens "outside"
        scores higher regardless of the adjacent labels.
        """
        transitions = self.transitions
        entry_margin = (transitions[:, :1] - transitions[:, 1:]).min(axis=0)
        exit_margin = (transitions[0] - transitions[1:]).min(axis=1, initial=0)
        return (
            entry_margin
            + np.arange(self.max_tokens)[:, None] * transitions[0, 0]
            + exit_margin
            - _ROUNDING_TOLERANCE
        )

    def contenders(self, candidates: Candidates) -> Candidates:
        """Return the candidates that meet the score threshold for at least one label."""
        return candidates.take(
            (
                self._entity_scores(candidates) >= self.hurdles()[candidates.length - 1]
            ).any(axis=1)
        )

    def best_among(self, offsets: np.ndarray, candidates: Candidates) -> Entities:
        """Run `best_entities` on the given candidates, whose `end` indexes into the concatenated sequences.

        A token not covered by any candidate must be "outside", so the labels on either side are independent.
        Viterbi therefore visits only runs of covered tokens, plus the next token in each run's sequence.
        """
        candidates = candidates.take(np.argsort(candidates.end, kind="stable"))
        follows_covered = np.zeros(offsets[-1] + 1, bool)
        follows_covered[
            arrays.concat_ranges(
                candidates.end - candidates.length + 2, candidates.length
            )
        ] = True
        is_covered = follows_covered[1:].copy()
        follows_covered[offsets] = False
        tokens = np.flatnonzero(is_covered | follows_covered[:-1])
        if not len(tokens):
            return Entities(tokens, tokens, tokens)

        def get_candidates(ends: np.ndarray) -> Candidates:
            low, high = (
                np.searchsorted(candidates.end, tokens[ends], side)
                for side in ("left", "right")
            )
            return candidates.take(arrays.concat_ranges(low, high - low))._replace(
                end=arrays.segment_ids(high - low)
            )

        entities = self.best_entities(
            np.append(np.flatnonzero(~follows_covered[tokens]), len(tokens)),
            get_candidates,
        )
        return entities._replace(last=tokens[entities.last])

    def best_entities(
        self, offsets: np.ndarray, get_candidates: CandidateGenerator
    ) -> Entities:
        """Decode the entities of each non-empty sequence using Viterbi over segment boundaries and labels."""
        order, step_offsets = arrays.time_major_order(offsets)
        shape = (len(order), len(self.transitions))
        start_scores = np.zeros(shape)
        end_scores = np.zeros(shape)
        best_length = np.zeros(shape, np.int8)
        best_prev_label = np.zeros(shape, np.int8)
        for chunk_start in range(0, len(order), _ENDS_PER_CHUNK):
            chunk = order[chunk_start : chunk_start + _ENDS_PER_CHUNK]
            scores = self.scores(get_candidates(chunk), len(chunk))
            inner_offsets = step_offsets[
                np.searchsorted(
                    step_offsets, chunk_start, side="right"
                ) : np.searchsorted(step_offsets, chunk_start + len(chunk))
            ]
            for start, stop in pairwise(
                [0, *(inner_offsets - chunk_start).tolist(), len(chunk)]
            ):
                tokens = chunk[start:stop]
                if chunk_start + start < step_offsets[1]:
                    start_scores[tokens] = self.transitions[0]
                else:
                    transition_scores = (
                        end_scores[tokens - 1, :, None] + self.transitions
                    )
                    start_scores[tokens], best_prev_label[tokens] = (
                        transition_scores.max(axis=1),
                        transition_scores.argmax(axis=1),
                    )
                segment_starts = tokens[:, None] - np.arange(self.max_tokens)
                path_scores = (
                    start_scores.take(segment_starts, axis=0, mode="clip")
                    + scores[start:stop]
                )
                end_scores[tokens], best_length[tokens] = (
                    path_scores.max(axis=1),
                    path_scores.argmax(axis=1) + 1,
                )

        first, last = offsets[:-1], offsets[1:] - 1
        label = end_scores[last].argmax(axis=1)
        entities = [np.empty((3, 0), np.int64)]
        while len(last):
            length = best_length[last, label]
            if label.any():
                entities.append(np.stack([last, length, label])[:, label > 0])
            label = best_prev_label[last - length + 1, label]
            last = last - length
            is_active = last >= first
            first = first[is_active]
            last = last[is_active]
            label = label[is_active]
        return Entities(*np.concatenate(entities, axis=1))

    def posteriors(
        self, offsets: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment posteriors (indexed like `scores`) and expected transition counts by forward-backward."""
        order, step_offsets = arrays.time_major_order(offsets)
        tokens_by_step = [order[start:stop] for start, stop in pairwise(step_offsets)]
        starts_by_step = [
            tokens[:, None] - np.arange(min(step + 1, self.max_tokens))
            for step, tokens in enumerate(tokens_by_step)
        ]
        start_scores, end_scores, start_probs, end_probs = np.zeros(
            (4, len(order), len(self.transitions))
        )
        for step, (tokens, segment_starts) in enumerate(
            zip(tokens_by_step, starts_by_step)
        ):
            start_scores[tokens] = (
                _logsumexp(end_scores[tokens - 1, :, None] + self.transitions)
                if step
                else self.transitions[0]
            )
            end_scores[tokens] = _logsumexp(
                start_scores[segment_starts] + scores[tokens, : step + 1]
            )

        posteriors = np.zeros_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        last_tokens = offsets[1:] - 1
        end_probs[last_tokens] = _scores_to_probabilities(
            end_scores[last_tokens], _logsumexp(end_scores[last_tokens])
        )
        for step, (tokens, segment_starts) in reversed(
            list(enumerate(zip(tokens_by_step, starts_by_step)))
        ):
            segment_probs = end_probs[tokens, None] * _scores_to_probabilities(
                start_scores[segment_starts] + scores[tokens, : step + 1],
                end_scores[tokens],
            )
            posteriors[tokens, : step + 1] = segment_probs
            start_probs[segment_starts] += segment_probs
            if step:
                transition_probs = start_probs[tokens, None] * _scores_to_probabilities(
                    end_scores[tokens - 1, :, None] + self.transitions,
                    start_scores[tokens],
                )
                end_probs[tokens - 1] = transition_probs.sum(axis=2)
                transition_counts += transition_probs.sum(axis=0)
        transition_counts[0] += start_probs[offsets[:-1]].sum(axis=0)
        return posteriors, transition_counts

    def fit(
        self,
        batches: list[tuple[np.ndarray, Candidates, Entities]],
        epochs: int,
        learning_rate: float = 0.5,
    ) -> None:
        """Maximize the conditional likelihood with Adagrad. Each batch is (offsets, all candidates, true entities)."""
        weight_grad_squares = np.ones_like(self.weights)
        transition_grad_squares = np.ones_like(self.transitions)
        for offsets, candidates, true_entities in batches * epochs:
            errors, transition_grad = self.posteriors(
                offsets, self.scores(candidates, offsets[-1])
            )
            errors[
                true_entities.last, true_entities.length - 1, true_entities.label
            ] -= 1
            errors = errors[candidates.end, candidates.length - 1, 1:]
            candidate_indices, label_indices = np.nonzero(
                np.abs(errors) > _PRUNING_THRESHOLD
            )
            flat_indices = (
                candidates.features[:, candidate_indices].astype(np.int64)
                * errors.shape[1]
                + label_indices
            )
            weight_indices, inverse = np.unique(
                flat_indices.ravel(), return_inverse=True
            )
            weight_grad = np.bincount(
                inverse,
                np.tile(errors[candidate_indices, label_indices], len(flat_indices)),
            )
            weight_grad_squares.ravel()[weight_indices] += weight_grad**2
            self.weights.ravel()[weight_indices] -= (
                learning_rate
                * weight_grad
                / np.sqrt(weight_grad_squares.ravel()[weight_indices])
            )

            np.subtract.at(
                transition_grad, _true_transitions(offsets, true_entities), 1
            )
            transition_grad_squares += transition_grad**2
            self.transitions -= (
                learning_rate * transition_grad / np.sqrt(transition_grad_squares)
            )


def _true_transitions(
    offsets: np.ndarray, true_entities: Entities
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels before and after each segment boundary in the ground-truth labelling."""
    labels = np.zeros(offsets[-1], np.int64)
    is_segment_start = np.ones(offsets[-1], bool)
    entity_starts = true_entities.last - true_entities.length + 1
    labels[arrays.concat_ranges(entity_starts, true_entities.length)] = np.repeat(
        true_entities.label, true_entities.length
    )
    is_segment_start[
        arrays.concat_ranges(entity_starts + 1, true_entities.length - 1)
    ] = False
    prev_labels = np.roll(labels, 1)
    prev_labels[offsets[:-1]] = 0
    return prev_labels[is_segment_start], labels[is_segment_start]
