"""Tokenization using a `tokenizers` file, with a word-level cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sunward.llm import arrays
from sunward.llm.texts import byte_class, members

_REMEMBERED_BYTES = 4 << 20
_BYTES_PER_CALL = 16 << 10

_LETTER = byte_class(lambda byte: bytes([byte]).isalpha())
_ASCII_NON_LETTER = byte_class(
    lambda byte: 0x20 < byte < 0x7F and not bytes([byte]).isalpha()
)
_SPACE = byte_class(lambda byte: byte in b" \n")
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_TWO_BYTE_LEAD = byte_class(lambda byte: 0xC3 <= byte <= 0xDF)


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. It is serialized with the tasks, so executors do not need the file.

    `folder` defaults to the TOKENIZER_DIR environment variable.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and the ids of the
    pieces are kept in a bounded cache. Texts are not split for other tokenizers or if they contain an added token.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = max(self.tokenizer.get_vocab().values()) + 1
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self._cuts_at_words = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._pieces = pa.array([], pa.binary())
        self._ids = np.empty(0, np.int32)
        self._id_counts = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        self._forget_newest()
        data, offsets = arrays.get_bytes_and_offsets(texts)
        boundaries = self._cuts(texts, data, offsets)
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, arrays.binary_array(data, boundaries)]
        ).dictionary_encode()
        self._learn(dict_encoded.dictionary[n_cached:])
        piece_idx = dict_encoded.indices[n_cached:].to_numpy()
        counts = self._id_counts[piece_idx]
        ids = self._ids[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(self._id_counts)[piece_idx], counts
            )
        ]
        return (
            ids,
            arrays.lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)],
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return split offsets: text boundaries, starts of whitespace, and punctuation or digits after a letter."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_at_words:
            is_letter = members(data, _LETTER)
            is_punct_or_digit = members(data, _ASCII_NON_LETTER)
            is_non_space = is_letter | is_punct_or_digit
            is_non_space[1:] |= members(data, _TWO_BYTE_LEAD)[:-1]
            is_boundary[1:-1] = (
                is_non_space[:-1] & members(data, _SPACE)[1:]
                | is_letter[:-1] & is_punct_or_digit[1:]
            )
            content = data.tobytes()
            for token in (token for token in self._added if token.encode() in content):
                for text_idx in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, pieces: pa.Array) -> None:
        ids, counts = [self._ids], [self._id_counts]
        for chunk in arrays.chunk_slices(
            pc.binary_length(pieces).to_numpy(), _BYTES_PER_CALL
        ):
            words = (
                pieces[chunk].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            encoding = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
            )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids, self._id_counts = np.concatenate(ids), np.concatenate(counts)

    def _forget_newest(self) -> None:
        """Evict the newest entries beyond the cache limit, since pieces seen first tend to be the most frequent."""
        n_retained = (
            int(
                np.searchsorted(
                    arrays.get_bytes_and_offsets(self._pieces)[1],
                    _REMEMBERED_BYTES,
                    side="right",
                )
            )
            - 1
        )
        self._pieces, self._id_counts = (
            self._pieces[:n_retained],
            self._id_counts[:n_retained],
        )
        self._ids = self._ids[: self._id_counts.sum()]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python process's encoder, so that successive tasks share its cache."""
    return Encoder(definition)
