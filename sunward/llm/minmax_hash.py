"""Word shingles and their min-max hash signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count

from sunward.llm import arrays
from sunward.llm.texts import Words, byte_class, map_texts, sanitize_text

_NOT_SPACE = byte_class(lambda byte: not bytes([byte]).isspace())
# Each chunk's shingles are permuted many times, so keep chunks small enough to fit in the CPU cache.
_CHUNK_BYTES = 512 << 10
_PARITY_BITS = 1024


def min_symmetric_difference(parity: Column, other_parity: Column) -> Column:
    """Return a lower bound on the symmetric difference size. Each shingle flips one bit of its set's parity bitmap."""
    return sum(
        bit_count(parity[word].bitwiseXOR(other_parity[word]))
        for word in range(_PARITY_BITS // 64)
    )


@dataclass(frozen=True)
class Shingling:
    """Converts a text to a set of shingles of `words` words, splitting on ASCII whitespace and lowercasing A-Z.

    A shorter text produces a single shingle of all its words, and a text without words produces none.
    """

    words: int = 5

    def hash_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text and the per-text offsets."""
        words = Words.lowered(texts, _NOT_SPACE)
        n_words = np.diff(words.offsets)
        # Pad each text with zeros so that shingles never cross text boundaries.
        starts = words.offsets[:-1] + self.words * np.arange(len(texts))
        padded = np.zeros(words.offsets[-1] + self.words * (len(texts) + 1), np.uint64)
        padded[arrays.concat_ranges(starts, n_words)] = words.hashes()
        rolling_hashes = padded[: -self.words].copy()
        for shift in range(1, self.words):
            rolling_hashes *= arrays.GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift - self.words]

        counts = np.maximum(n_words - self.words + 1, n_words > 0)
        hashes = rolling_hashes[arrays.concat_ranges(starts, counts)]
        offsets = arrays.lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return hashes[unique_indices], np.searchsorted(unique_indices, offsets)

    def hashed(self, text: Column | str) -> Column:
        """Return a struct of the distinct shingle `hashes` and a `parity` bitmap for `min_symmetric_difference`."""

        def hash_batch(texts: pa.Array) -> pa.Array:
            hashes, offsets = self.hash_sets(texts)
            bits = arrays.segment_ids(np.diff(offsets)) * _PARITY_BITS + (
                hashes % _PARITY_BITS
            ).view(np.int64)
            parity = np.packbits(
                np.bincount(bits, minlength=len(texts) * _PARITY_BITS) % 2
            ).view(np.int64)
            return arrays.struct_array(
                hashes=arrays.list_array(hashes.view(np.int64), offsets),
                parity=arrays.list_array(
                    parity, _PARITY_BITS // 64 * np.arange(len(texts) + 1)
                ),
            )

        return map_texts(
            text,
            hash_batch,
            "struct<hashes:array<bigint>,parity:array<bigint>>",
            _CHUNK_BYTES,
        )

    def are_similar(
        self, text: Column | str, other: Column | str, percent: int
    ) -> Column:
        """Check whether the Jaccard similarity is at least `percent`, comparing exact shingles rather than hashes."""

        def extract_shingles(content: bytes) -> set[tuple[bytes, ...]]:
            words = content.lower().split()
            return set(
                zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
            )

        def compare_batch(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            # Rows are usually sorted by the other text, so cache its most recent shingle set.
            extract_shingles_cached = lru_cache(maxsize=1)(extract_shingles)
            results = []
            for left_text, right_text in zip(
                texts.cast(pa.large_binary()), other_texts.cast(pa.large_binary())
            ):
                left = extract_shingles(left_text.as_py())
                right = extract_shingles_cached(right_text.as_py())
                overlap = len(left & right)
                results.append(
                    overlap > 0
                    and 100 * overlap >= percent * (len(left) + len(right) - overlap)
                )
            return pa.array(results, pa.bool_())

        return arrow_udf(compare_batch, "boolean").asNondeterministic()(
            sanitize_text(text), sanitize_text(other)
        )


@dataclass(frozen=True)
class MinMaxHash:
    """Builds signatures of `bands * rows` values from the minima and maxima of half as many permutations.

    Each value collides with probability equal to the Jaccard similarity of the two sets. With the defaults, the
    probability of sharing no band is about 2e-6 at similarity 0.75 and 5e-9 at similarity 0.8.
    """

    bands: int = 48
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bands < 2 or self.bands % 2 or self.rows < 1:
            raise ValueError(
                "Half of the bands hold minima and half maxima, so their number must be even."
            )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the signature matrix: one column per non-empty set, with its minima followed by its maxima."""
        n_permutations = self.bands * self.rows // 2
        seeds = arrays.mix64(
            (np.arange(1, n_permutations + 1, dtype=np.uint64) + (self.seed << 32))
            * arrays.GOLDEN_GAMMA
        )
        starts = offsets[:-1][np.diff(offsets) > 0]
        elements = (hashes >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(elements)
        extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
        # Multiplying by an odd number permutes the 32-bit integers.
        for multiplier, minima, maxima in zip(seeds.astype(np.uint32) | 1, *extrema):
            np.multiply(elements, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        return extrema.reshape(2 * n_permutations, len(starts))

    def sketch(self, text: Column | str, shingling: Shingling) -> Column:
        """Return a struct of `n_shingles` and the LSH `buckets`, one per band. An empty set has no buckets."""

        def sketch_batch(texts: pa.Array) -> pa.Array:
            hashes, offsets = shingling.hash_sets(texts)
            sizes = np.diff(offsets)
            banded = self.signatures(hashes, offsets).reshape(
                self.bands, self.rows, np.count_nonzero(sizes)
            )
            buckets = np.arange(self.bands, dtype=np.uint64)[:, None] << np.uint64(32)
            for row in range(self.rows):
                buckets = arrays.mix64(buckets + banded[:, row])
            bucket_lists = arrays.list_array(
                buckets.T.ravel().view(np.int64),
                arrays.lengths_to_offsets((sizes > 0) * self.bands),
            )
            return arrays.struct_array(n_shingles=sizes, buckets=bucket_lists)

        return map_texts(
            text,
            sketch_batch,
            "struct<n_shingles:bigint,buckets:array<bigint>>",
            _CHUNK_BYTES,
        )
