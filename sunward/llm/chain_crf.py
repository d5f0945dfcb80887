"""Batched inference for a linear-chain conditional random field (CRF).

Potentials have shape (n_labels, n_items). `transitions[i, j]` is the log-space score from label `i` to label `j`.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from sunward.llm import arrays


def forward_backward(
    potentials: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior marginals of all items and the expected count of each transition."""
    exp_transitions = np.exp(transitions).astype(potentials.dtype)
    order, step_offsets = arrays.time_major_order(offsets)
    bounds = pairwise(pairwise(step_offsets.tolist()))
    step_pairs = [
        (slice(prev, prev + stop - start), slice(start, stop))
        for (prev, _), (start, stop) in bounds
    ]

    belief = potentials.take(order, axis=1)
    belief /= belief.sum(axis=0)
    predicted = np.empty_like(belief)
    for previous, current in step_pairs:
        predicted[:, current] = prior = exp_transitions.T @ belief[:, previous]
        prior *= belief[:, current]
        np.divide(prior, np.add.reduce(prior), out=belief[:, current])
    unscaled_counts = np.zeros_like(exp_transitions)
    for previous, current in reversed(step_pairs):
        correction = belief[:, current] / predicted[:, current]
        previous_belief = belief[:, previous]
        unscaled_counts += previous_belief @ correction.T
        previous_belief *= exp_transitions @ correction

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return belief.take(inverse_order, axis=1), unscaled_counts * exp_transitions


def _transfer_matrices(
    potentials: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    exp_transitions: np.ndarray,
) -> np.ndarray:
    """Return each chunk's transfer matrix: the relative weight of its label sequences by first and last label."""
    transfers = np.eye(len(exp_transitions), dtype=exp_transitions.dtype)[
        :, :, None
    ] * potentials.take(starts, axis=1)
    for step in range(1, lengths.max(initial=0)):
        extended = (exp_transitions.T @ transfers) * potentials.take(
            starts + step, axis=1, mode="clip"
        )
        np.divide(
            extended, extended.sum(axis=(0, 1)), out=transfers, where=lengths > step
        )
    return transfers.transpose(2, 0, 1).astype(float)


def posteriors(
    potentials: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    chunk_size: int = 512,
) -> np.ndarray:
    """Compute the `forward_backward` posteriors in a number of vectorized steps that does not grow with length.

    Long sequences are split into chunks. The forward and backward messages from the rest of the sequence are
    multiplied into each chunk's boundary potentials, which makes the chunks independent. The result is exact.
    """
    exp_transitions = np.exp(transitions).astype(potentials.dtype)
    n_chunks = -(-np.diff(offsets) // chunk_size)
    bounds = np.append(
        np.repeat(offsets[:-1], n_chunks)
        + chunk_size * arrays.concat_ranges(0, n_chunks),
        offsets[-1],
    )
    is_split = np.repeat(n_chunks > 1, n_chunks)
    starts = bounds[:-1][is_split]
    transfers = _transfer_matrices(
        potentials, starts, np.diff(bounds)[is_split], exp_transitions
    )

    adjusted_potentials = potentials.copy()
    for first, stop in pairwise(arrays.lengths_to_offsets(n_chunks[n_chunks > 1])):
        forward = backward = np.ones(len(exp_transitions))
        for forward_chunk, backward_chunk in zip(
            range(first + 1, stop), range(stop - 2, first - 1, -1)
        ):
            forward = forward @ transfers[forward_chunk - 1] @ exp_transitions
            backward = exp_transitions @ transfers[backward_chunk + 1] @ backward
            forward = forward / forward.sum()
            backward = backward / backward.sum()
            adjusted_potentials[:, starts[forward_chunk]] *= forward
            adjusted_potentials[:, starts[backward_chunk + 1] - 1] *= backward
    return forward_backward(adjusted_potentials, bounds, transitions)[0]
