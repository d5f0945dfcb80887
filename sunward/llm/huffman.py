"""Canonical length-limited Huffman codes, applied to independent blocks of token ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from sunward.llm import arrays

# A code must fit in a byte-aligned 32-bit window, which may start up to seven bits before it.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most `max_bits` bits. Ids that do not occur get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). If ids with equal counts get different
    lengths, the smaller id gets the longer code.
    """
    used = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used) > 1 << max_bits:
        raise ValueError(
            f"{len(used)} ids cannot be coded in {max_bits} bits; the most allowed is {MAX_CODE_BITS}."
        )
    ids_by_count = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[ids_by_count].astype(np.int64)
    level, leaf_flags = leaves[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, level[:-1:2] + level[1::2]])
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        leaf_flags.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(leaf_flags):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by per-id code lengths. Codes are assigned in ascending (length, id) order.

    Blocks are byte-aligned, packed most significant bit first, and zero-padded. A block's checkpoints are the
    bit offsets of the ids at positions 0, `interval`, 2 * `interval` and so on.
    """

    lengths: np.ndarray
    interval: int

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _canonical(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical order, and the number of maximum-length bit patterns prefixed by each id's code."""
        used = np.flatnonzero(self.lengths)
        ids = used[np.argsort(self.lengths[used], kind="stable")]
        return ids, 1 << (self._longest - self.lengths[ids].astype(np.int64))

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        ids, n_patterns = self._canonical
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = arrays.lengths_to_offsets(n_patterns)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each maximum-length bit pattern to `id << 5 | length` for its leading code."""
        ids, n_patterns = self._canonical
        return np.repeat((ids << 5 | self.lengths[ids]).astype(np.uint32), n_patterns)

    def n_checkpoints(self, n_ids: np.ndarray) -> np.ndarray:
        return -(-n_ids // self.interval)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty blocks and return the bytes, the blocks' byte offsets, and all their checkpoints."""
        ids = ids.astype(np.int64)
        widths = self.lengths.take(ids)
        widths[offsets[1:] - 1] += (
            -arrays.segment_sums(widths, offsets, np.int64) % 8
        ).astype(np.uint8)
        bit_positions = arrays.lengths_to_offsets(widths)

        # At least one code starts in every 32-bit word, and no code extends beyond the next word.
        shifted_codes = self._left_aligned.take(ids) >> (bit_positions[:-1] & 31).view(
            np.uint64
        )
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, arrays.run_starts(bit_positions[:-1] >> 5)
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0)).astype(np.uint32)
        words[1:] |= word_pairs.astype(np.uint32)

        counts = self.n_checkpoints(np.diff(offsets))
        starts = np.repeat(offsets[:-1], counts)
        checkpoints = (
            bit_positions[starts + self.interval * arrays.concat_ranges(0, counts)]
            - bit_positions[starts]
        )
        return (
            words.astype(">u4").view(np.uint8),
            bit_positions[offsets] >> 3,
            checkpoints,
        )

    def decode(
        self, data: np.ndarray, bit_offsets: np.ndarray, n_ids: np.ndarray
    ) -> np.ndarray:
        """Decode up to `interval` ids from each bit offset, vectorized across offsets with one table lookup per id."""
        n_steps = int(n_ids.max(initial=0))
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((n_steps, len(bit_offsets)), np.uint32)
        bit_positions = bit_offsets.astype(np.int64)
        for step_entries in entries:
            lookahead = windows.take(bit_positions >> 3, mode="clip") << (
                bit_positions & 7
            ).astype(np.uint32)
            self._table.take(
                lookahead >> (32 - self._longest), mode="clip", out=step_entries
            )
            bit_positions += step_entries & 31
        return entries.T[np.arange(n_steps) < n_ids[:, None]] >> 5
