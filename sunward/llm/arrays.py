"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array.

Sequence `i` is `values[offsets[i]:offsets[i + 1]]`, as in an Arrow list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_features(template_id: int, values: np.ndarray, bits: int) -> np.ndarray:
    """Hash a feature template's values to indices in a table of `2 ** bits` weights."""
    hashed = values.astype(np.uint64)
    hashed += mix64(np.array([template_id + 1], np.uint64))
    hashed *= GOLDEN_GAMMA
    hashed >>= np.uint64(64 - bits)
    return hashed.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each sequence along the last axis. Empty sequences sum to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    totals = np.zeros((*values.shape[:-1], len(is_nonempty)), dtype or values.dtype)
    totals[..., is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], axis=-1, dtype=totals.dtype
    )
    return totals


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that arrange elements in time-major order, and the offsets of the time steps.

    Within a step, sequences are sorted longest first, so the active ones always form a prefix. A dynamic
    program over all sequences then takes one vectorized operation per step.
    """
    lengths = np.diff(offsets)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    return starts[concat_ranges(0, n_active)] + segment_ids(
        n_active
    ), lengths_to_offsets(n_active)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each sequence."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
