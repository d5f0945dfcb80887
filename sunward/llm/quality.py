"""Document quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed features scores each text, and ascending thresholds map the score to a grade:
P(grade above the k-th) = sigmoid(score - threshold k). Word and stem counts are not normalized by text length, so
a few insults still affect the score of a long text. Case, separator and repeated-word features use relative
frequencies.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, tanh

from sunward.llm import arrays
from sunward.llm.sampling import SampleLimit, labelled_sample
from sunward.llm.texts import Words, byte_class, leading_bytes, map_texts

_WORD_BYTES = byte_class(lambda byte: byte >= 0x80 or bytes([byte]).isalnum())
_FEATURE_BITS = 32
_STEM_BYTES = 6
# Term counts are clipped to this value: further occurrences of a word add no evidence.
_SIGNIFICANT_COUNT = 4
_CHUNK_BYTES = 1 << 20
_MIN_DOCUMENTS_PER_FEATURE = 3
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2


class _Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def _count_features(
    template_id: int, text_idx: np.ndarray, values: np.ndarray
) -> _Features:
    """Count the occurrences of each hashed value per text."""
    keys = np.sort(
        text_idx << _FEATURE_BITS
        | arrays.hash_features(template_id, values, _FEATURE_BITS)
    )
    run_starts = arrays.run_starts(keys)
    distinct_keys = keys[run_starts]
    counts = np.diff(run_starts, append=len(keys))
    return _Features(
        distinct_keys >> _FEATURE_BITS,
        distinct_keys & ((1 << _FEATURE_BITS) - 1),
        counts,
    )


def _damped_frequency(count: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return a scaled relative frequency that saturates above about 1/3, smoothed to downweight very short texts."""
    return 4 * np.tanh(6 * count / (n_words + 4))


def _extract_features(texts: pa.Array) -> _Features:
    words = Words.lowered(texts, _WORD_BYTES)
    raw_bytes, text_offsets = arrays.get_bytes_and_offsets(texts)
    n_words = np.diff(words.offsets)
    ends = words.starts + words.lengths
    hashes = words.hashes()
    text_idx = arrays.segment_ids(n_words)

    gap_ends = np.minimum(
        np.append(words.starts, len(raw_bytes))[1:], text_offsets[text_idx + 1]
    )
    case = (raw_bytes[words.starts] != words.data[words.starts]) + 2 * (
        raw_bytes[ends - 1] != words.data[ends - 1]
    )
    is_repeat = np.zeros(len(text_idx), bool)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    shapes = np.where(
        is_repeat,
        -1,
        case + 4 * (words.lengths > 3) + 8 * np.minimum(gap_ends - ends, 3),
    )
    stems = leading_bytes(
        words.data, words.starts, np.minimum(words.lengths, _STEM_BYTES)
    )
    is_long = words.lengths > _STEM_BYTES

    word_counts = _count_features(0, text_idx, hashes)
    stem_counts = _count_features(1, text_idx[is_long], stems[is_long])
    style_counts = [
        _count_features(2, text_idx, shapes),
        _count_features(3, text_idx, leading_bytes(raw_bytes, ends, gap_ends - ends)),
    ]
    length_bucket = np.log2(n_words + 1).astype(np.int64)
    diversity_bucket = (
        10
        * np.bincount(word_counts.text, minlength=len(texts))
        // np.maximum(n_words, 1)
    )
    parts = [
        *(
            part._replace(value=np.minimum(part.value, _SIGNIFICANT_COUNT))
            for part in (word_counts, stem_counts)
        ),
        *(
            part._replace(value=_damped_frequency(part.value, n_words[part.text]))
            for part in style_counts
        ),
        _count_features(
            4, np.arange(len(texts)), 16 * length_bucket + diversity_bucket
        ),
    ]
    return _Features(*map(np.concatenate, zip(*parts)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the grades in ascending order, the thresholds between them, and the non-zero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_idx, feature_ids, values = _extract_features(texts)
        weight_idx = pd.Index(self.features).get_indexer(feature_ids)
        matched = np.flatnonzero(weight_idx >= 0)
        return pa.array(
            np.bincount(
                text_idx[matched],
                values[matched] * self.weights[weight_idx[matched]],
                len(texts),
            ),
            pa.float64(),
        )

    def score(self, text: Column | str) -> Column:
        return map_texts(text, self._scores, "double", _CHUNK_BYTES)

    def probability_from(self, score: Column, grade: float) -> Column:
        """Return the probability that a text with this score is graded `grade` or higher."""
        n_lower_grades = int(np.searchsorted(self.grades, grade))
        if n_lower_grades in (0, len(self.grades)):
            return lit(float(n_lower_grades == 0))
        return 0.5 + 0.5 * tanh(
            (score - float(self.thresholds[n_lower_grades - 1])) / 2
        )

    def expected_grade(self, score: Column) -> Column:
        steps = zip(self.grades[1:], np.diff(self.grades).tolist())
        return sum(
            (step * self.probability_from(score, grade) for grade, step in steps),
            lit(float(self.grades[0])),
        )


def nll_gradients(
    scores: np.ndarray,
    levels: np.ndarray,
    thresholds: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the weighted negative log-likelihood with respect to the scores and the thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    # For numerical stability, a level's probability is factored as sigmoid(high) * sigmoid(-low) * (1 - exp(low - high)).
    grad_width = 1 / np.expm1(np.diff(cutpoints))[levels]
    grad_high = sample_weights * (
        -_sigmoid(scores - cutpoints[levels + 1]) - grad_width
    )
    grad_low = sample_weights * (_sigmoid(cutpoints[levels] - scores) + grad_width)
    grad_cutpoints = np.bincount(levels + 1, grad_high, len(cutpoints)) + np.bincount(
        levels, grad_low, len(cutpoints)
    )
    return -grad_high - grad_low, grad_cutpoints[1:-1]


def _fit(
    matrix: _Features, levels: np.ndarray, sample_weights: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, ...]:
    """Fit weights and thresholds with proximal Adam. Threshold gaps are fitted in log space to keep them positive."""
    n_weights = matrix.feature.max(initial=-1) + 1
    parameters, first_moment, second_moment = np.zeros((3, n_weights + levels.max()))
    weights = parameters[:n_weights]
    gaps = parameters[n_weights:]

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(gaps[:1], np.exp(gaps[1:])))

    for step in range(1, _TRAINING_STEPS + 1):
        scores = np.bincount(
            matrix.text, matrix.value * weights[matrix.feature], len(levels)
        )
        grad_scores, grad_thresholds = nll_gradients(
            scores, levels, compute_thresholds(), sample_weights
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(gaps[1:])
        )
        gradient = np.append(
            np.bincount(
                matrix.feature, matrix.value * grad_scores[matrix.text], n_weights
            ),
            grad_gaps,
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * min(step / 30, 1, 2 - 2 * step / _TRAINING_STEPS)
            / (np.sqrt(second_moment) + l1_penalty)
        )
        parameters -= step_size * first_moment
        weights[:] = np.sign(weights) * np.maximum(
            np.abs(weights) - step_size[:n_weights] * l1_penalty, 0
        )
    return weights, compute_thresholds()


def train_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    sample: SampleLimit = SampleLimit(3000, 12 << 20),
    l1_penalty: float = 1.0,
) -> QualityModel:
    """Fit an L1-regularized model to a bounded sample of the `ratings` (doc_id, grade).

    Grades are numeric, and higher is better. The sample is stratified equally by grade and reweighted to the true
    grade frequencies. Null ratings and ratings without a matching document are ignored. If only one grade occurs,
    the model always predicts it; if none does, it always predicts grade 0.
    """
    sampled = labelled_sample(
        documents,
        ratings.select("doc_id", col("grade").cast("double").alias("label")),
        sample,
    )
    grades, levels, counts = np.unique(
        sampled["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return QualityModel(
            grades if len(grades) else np.zeros(1),
            np.empty(0),
            np.empty(0, np.int64),
            np.empty(0),
        )

    texts = sampled["text"].combine_chunks()
    parts = []
    for chunk in arrays.chunk_slices(
        np.diff(arrays.get_bytes_and_offsets(texts)[1]), _CHUNK_BYTES
    ):
        part = _extract_features(texts[chunk])
        parts.append(part._replace(text=part.text + chunk.start))
    text_idx, feature_ids, values = map(np.concatenate, zip(*parts))
    column_idx = pd.factorize(feature_ids)[0]
    is_frequent = np.bincount(column_idx)[column_idx] >= _MIN_DOCUMENTS_PER_FEATURE
    column_idx, features = pd.factorize(feature_ids[is_frequent])

    sample_weights = sampled["population"].to_numpy() / counts[levels]
    matrix = _Features(text_idx[is_frequent], column_idx, values[is_frequent])
    weights, thresholds = _fit(
        matrix, levels, sample_weights / sample_weights.mean(), l1_penalty
    )
    return QualityModel(
        grades, thresholds, features[weights != 0], weights[weights != 0]
    )


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return one row (doc_id, expected_grade, tail_probability, kept) per input row, without a shuffle.

    A document is kept if P(grade >= `min_grade`) is at least `min_probability`. Texts are scored in full, without
    truncation. Null text is graded as empty text.
    """
    score = col("score")
    tail_probability = F.round(model.probability_from(score, min_grade), 6)
    return documents.select("doc_id", model.score("text").alias("score")).select(
        "doc_id",
        F.round(model.expected_grade(score), 6).alias("expected_grade"),
        tail_probability.alias("tail_probability"),
        (tail_probability >= min_probability).alias("kept"),
    )
