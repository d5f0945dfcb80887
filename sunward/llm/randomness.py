"""Statistical tests for whether tokens were sampled uniformly from an encoding's alphabet.

Each test returns one p-value per token, which is uniform for random tokens and near 0 for words and identifiers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from sunward.llm import arrays

_ERFC = np.frompyfunc(math.erfc, 1, 1)


@dataclass(frozen=True)
class TokenEncoding:
    """An alphabet split into character classes whose frequencies differ widely in natural text."""

    name: str
    classes: tuple[str, ...]

    @cached_property
    def alphabet(self) -> bytes:
        return "".join(self.classes).encode()

    @cached_property
    def foreign(self) -> bytes:
        return bytes(range(256)).translate(None, self.alphabet)

    def transcribe(self, text: bytes) -> bytes:
        """Remove characters outside the alphabet, first normalizing case if the alphabet is single-case."""
        if self.alphabet.isupper() or self.alphabet.islower():
            text = text.upper() if self.alphabet.isupper() else text.lower()
        return text.translate(None, self.foreign)

    def symbols(self, text: bytes) -> np.ndarray:
        """Map each character to its index in the alphabet."""
        return np.frombuffer(
            text.translate(
                bytes.maketrans(self.alphabet, bytes(range(len(self.alphabet))))
            ),
            np.uint8,
        )


ENCODINGS = (
    TokenEncoding("hex", (digits, "abcdef")),
    TokenEncoding("hex", (digits, "ABCDEF")),
    TokenEncoding("base32", (ascii_uppercase, "234567")),
    TokenEncoding("base36", (digits, ascii_lowercase)),
    TokenEncoding("base36", (digits, ascii_uppercase)),
    TokenEncoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    TokenEncoding("base64", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    TokenEncoding("base64url", (ascii_uppercase, ascii_lowercase, digits + "-_")),
)


def infer_encoding(token: str) -> int | None:
    """Return the index in `ENCODINGS` of the smallest encoding that could have produced the token, or None.

    A single-case encoding matches only if the token has both letters and digits. A plain word or number is
    therefore tested against a mixed-case alphabet, and fails.
    """
    token_chars = set(token)
    for index, encoding in enumerate(ENCODINGS):
        has_required_classes = len(encoding.classes) > 2 or not any(
            map(token_chars.isdisjoint, encoding.classes)
        )
        if has_required_classes and not token.encode().translate(
            None, encoding.alphabet
        ):
            return index
    return None


def _normal_upper_tail(z: np.ndarray) -> np.ndarray:
    return _ERFC(z / math.sqrt(2)).astype(float) / 2


def _chi_squared_tail(statistic: np.ndarray, dof: np.ndarray | int) -> np.ndarray:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return _normal_upper_tail(
        (np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(variance)
    )


class RandomnessTests:
    """Randomness tests for tokens of one encoding, given as concatenated symbols and offsets.

    Each token must have at least two symbols.
    """

    def __init__(
        self, encoding: TokenEncoding, symbols: np.ndarray, offsets: np.ndarray
    ):
        class_sizes = np.array([len(char_class) for char_class in encoding.classes])
        self._size = class_sizes.sum()
        self._shares = class_sizes / class_sizes.sum()
        self._symbols = symbols
        self._classes = arrays.segment_ids(class_sizes).astype(np.uint8)[symbols]
        self._offsets = offsets
        self._n = np.diff(offsets).astype(float)
        flat_indices = arrays.segment_ids(np.diff(offsets)) * self._size + symbols
        self._counts = np.bincount(
            flat_indices, minlength=len(self._n) * self._size
        ).reshape(-1, self._size)
        self._class_counts = arrays.segment_sums(
            self._counts, arrays.lengths_to_offsets(class_sizes)
        )

    def _over_neighbours(self, pair_values: np.ndarray) -> np.ndarray:
        """Sum the values of adjacent symbol pairs per token, ignoring pairs that cross a token boundary."""
        pair_values = np.append(pair_values, pair_values.dtype.type(0))
        pair_values[self._offsets[1:] - 1] = 0
        return arrays.segment_sums(pair_values, self._offsets, np.float64)

    def symbol_uniformity(self) -> np.ndarray:
        """Run Pearson's chi-squared test on symbol frequencies.

        Short tokens have expected counts far below 1, so the statistic is compared with a shifted chi-squared
        distribution that matches its exact mean, variance and skewness.
        """
        n, k = self._n, self._size
        statistic = k / n * (self._counts**2).sum(axis=1) - n
        variance = 2 * (k - 1) * (n - 1) / n
        third_moment = 4 * (k - 1) * (n - 1) * (k + 2 * n - 6) / n**2
        dof = 8 * variance**3 / third_moment**2
        return _chi_squared_tail(
            dof + (statistic - (k - 1)) * np.sqrt(2 * dof / variance), dof
        )

    def class_uniformity(self) -> np.ndarray:
        """Run Pearson's chi-squared test on character class frequencies, which has power even on short tokens."""
        expected = self._n[:, None] * self._shares
        statistic = ((self._class_counts - expected) ** 2 / expected).sum(axis=1)
        return _chi_squared_tail(statistic, len(self._shares) - 1)

    def runs(self) -> np.ndarray:
        """Apply a two-sided runs test to the sequence of character classes."""
        class_changes = self._over_neighbours(self._classes[1:] != self._classes[:-1])
        p_same_pair = (self._shares**2).sum()
        p_same_triple = (self._shares**3).sum()
        variance = (self._n - 1) * p_same_pair * (1 - p_same_pair) + 2 * (
            self._n - 2
        ) * (p_same_triple - p_same_pair**2)
        return 2 * _normal_upper_tail(
            np.abs(class_changes - (self._n - 1) * (1 - p_same_pair))
            / np.sqrt(variance)
        )

    def serial_correlation(self) -> np.ndarray:
        """Test the symbols' alphabet indices for lag-1 autocorrelation."""
        centred = (self._symbols - (self._size - 1) / 2).astype(np.float32)
        products = self._over_neighbours(centred[1:] * centred[:-1])
        return 2 * _normal_upper_tail(
            np.abs(products) / ((self._size**2 - 1) / 12 * np.sqrt(self._n - 1))
        )

    def combined(self) -> np.ndarray:
        """Combine the p-values of the four tests using Fisher's method."""
        p_values = [
            self.symbol_uniformity(),
            self.class_uniformity(),
            self.runs(),
            self.serial_correlation(),
        ]
        neg_log_sum = -np.log(np.maximum(p_values, 1e-300)).sum(axis=0)
        return np.exp(-neg_log_sum) * sum(
            neg_log_sum**power / math.factorial(power) for power in range(len(p_values))
        )
