"""Vectorized processing and word tokenization for text columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from sunward.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    segment_sums,
)
from sunward.operators.joins import broadcast_if_small
from sunward.session import ship_package

CHUNK_BYTES = 2 << 20
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace nulls with empty strings."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF. Nulls are passed as empty strings.

    `func` receives whole texts of similar length in chunks of about `portion_bytes`, which bounds its memory
    usage regardless of Spark's batch size.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        order = np.argsort(sizes, kind="stable")
        results = [
            func(texts.take(order[chunk]))
            for chunk in chunk_slices(sizes[order], portion_bytes)
        ]
        return pa.concat_arrays(results).take(np.argsort(order))

    ship_package(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def exclude_doc_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`.

    The excluded IDs are materialized eagerly and broadcast if small enough, which avoids shuffling the text.
    """
    excluded_ids = broadcast_if_small(excluded.select("doc_id"))
    return documents.join(
        excluded_ids,
        documents["doc_id"].eqNullSafe(excluded_ids["doc_id"]),
        "left_anti",
    )


def byte_class(predicate: Callable[[int], bool]) -> bytes:
    """Build a lookup table for `members` that flags the byte values satisfying `predicate`."""
    return bytes(predicate(byte) for byte in range(256))


def members(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(bytearray(data).translate(lookup_table), bool)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each range of `data` into a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_windows[starts] & _LEADING_BYTE_MASKS.take(lengths, mode="clip")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges. `offsets` delimits the words of each text."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        """Tokenize each text into maximal runs of the bytes selected by `word_mask`."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(word_mask[1:] & word_mask[:-1])
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(word_mask & is_boundary[:-1])
        lengths = np.flatnonzero(word_mask & is_boundary[1:]) + 1 - starts
        return cls(
            data, word_mask, starts, lengths, np.searchsorted(starts, text_offsets)
        )

    @classmethod
    def lowered(cls, texts: pa.Array, word_bytes: bytes) -> Words:
        """Lowercase ASCII letters, then tokenize into runs of bytes in the given `byte_class`."""
        data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
        return cls.where(data, offsets, members(data, word_bytes))

    def spellings(self) -> pa.Array:
        return binary_array(
            self.data[self.inside], lengths_to_offsets(self.lengths)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in eight-byte blocks."""
        hashes = mix64(
            leading_bytes(self.data, self.starts, self.lengths)
        ) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = leading_bytes(
            self.data,
            self.starts[word_indices] + block_offsets,
            self.lengths[word_indices] - block_offsets,
        )
        hashes[long_words] += segment_sums(
            mix64(mix64(blocks) + block_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_extra_blocks),
        )
        return hashes
