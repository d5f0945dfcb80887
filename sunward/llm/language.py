"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored using its affixes, byte n-grams and lexicon membership, and learned transition weights
model language switches. Forward-backward computes each word's posterior distribution over the languages.
A document's language is the one with the largest expected fraction of its words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from sunward.llm import arrays, chain_crf
from sunward.llm.sampling import SampleLimit, labelled_sample
from sunward.llm.texts import Words, byte_class, leading_bytes, map_texts, members

UNDETERMINED = "und"

_FEATURE_BITS = 18
_AFFIX_BYTES = (3, 5)
_LEXICON_WORDS = 500
_ASCII_LETTERS = byte_class(lambda byte: bytes([byte]).isalpha())

_TRAINING_STEPS = 120
_TEXTS_PER_BATCH = 64
_RUNS_PER_TEXT = 3
_MAX_RUN_WORDS = 24
_LEARNING_RATE = 0.15


def _extract_words(texts: pa.Array) -> Words:
    """Tokenize texts into runs of Unicode letters, including any combining marks that follow a letter."""
    data, offsets = arrays.get_bytes_and_offsets(texts)
    word_mask = members(data, _ASCII_LETTERS)
    non_ascii = np.flatnonzero(data >= 0x80)
    inverse, code_points = pd.factorize(
        np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32)
    )
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in code_points], "U1"
    )
    byte_categories = categories[inverse][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    word_mask[non_ascii] = byte_categories == "L"
    marks = non_ascii[byte_categories == "M"]
    text_ids = np.searchsorted(offsets, marks, side="right") - 1
    run_starts = arrays.run_starts(marks - np.arange(len(marks)) + text_ids)
    follows_letter = word_mask[marks[run_starts] - 1] & (
        marks[run_starts] > offsets[text_ids[run_starts]]
    )
    word_mask[marks] = np.repeat(follows_letter, np.diff(run_starts, append=len(marks)))
    return Words.where(data, offsets, word_mask)


def _build_vocabulary(words: Words) -> tuple[np.ndarray, pa.Array]:
    """Return each word's vocabulary index and the lowercased vocabulary."""
    word_ids, unique_hashes = pd.factorize(words.hashes())
    representatives = np.empty(len(unique_hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    lengths = words.lengths[representatives]
    word_bytes = arrays.binary_array(
        words.data[arrays.concat_ranges(words.starts[representatives], lengths)],
        arrays.lengths_to_offsets(lengths),
    )
    return word_ids, pc.utf8_lower(word_bytes.view(pa.string()))


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent words per language. `listings` holds the ID of the set of languages that list each word."""

    words: pa.Array
    listings: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array, words_by_language: list[np.ndarray]) -> _Lexicon:
        languages_by_word: dict[str, frozenset[int]] = {}
        for language, word_ids in enumerate(words_by_language):
            counts = np.bincount(word_ids)
            top_ids = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
            for word in vocabulary.take(top_ids[counts[top_ids] > 1]).to_pylist():
                languages_by_word[word] = languages_by_word.get(word, frozenset()) | {
                    language
                }
        set_ids = {
            languages: set_id
            for set_id, languages in enumerate(
                dict.fromkeys(languages_by_word.values()), 1
            )
        }
        return cls(
            pa.array(list(languages_by_word), pa.string()),
            np.array([*map(set_ids.get, languages_by_word.values()), 0]),
        )

    def look_up(self, words: pa.Array) -> np.ndarray:
        return self.listings[pc.index_in(words, self.words).fill_null(-1).to_numpy()]


class _Features:
    """Hashed features for a batch of words: n-grams per byte, and affixes and lexicon membership per word."""

    def __init__(self, words: pa.Array, lexicon: _Lexicon):
        data, self.offsets = arrays.get_bytes_and_offsets(words)
        starts, ends = self.offsets[:-1], self.offsets[1:]
        prev_bytes = np.roll(data, 1)
        next_bytes = np.roll(data, -1)
        prev_bytes[starts] = next_bytes[ends - 1] = 0
        bigrams = prev_bytes.astype(np.uint32) << 8 | data
        self.of_bytes = [
            arrays.hash_features(template, ngrams, _FEATURE_BITS)
            for template, ngrams in enumerate([bigrams, bigrams << 8 | next_bytes])
        ]
        word_features = [lexicon.look_up(words)]
        for size in _AFFIX_BYTES:
            lengths = np.minimum(ends - starts, size)
            word_features += [
                leading_bytes(data, starts, lengths),
                leading_bytes(data, ends - lengths, lengths),
            ]
        self.of_words = [
            arrays.hash_features(template, ids, _FEATURE_BITS)
            for template, ids in enumerate(word_features, 2)
        ]

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return exponentiated scores per language and word, scaled so that each word's maximum is 1."""
        scores = arrays.segment_sums(
            sum(weights.take(ids, axis=1) for ids in self.of_bytes), self.offsets
        )
        scores += sum(weights.take(ids, axis=1) for ids in self.of_words)
        return np.exp(np.maximum(scores - scores.max(axis=0), -30))

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature IDs and the per-language errors summed over each feature's occurrences."""
        byte_errors = np.repeat(errors, np.diff(self.offsets), axis=1)
        feature_errors = np.concatenate(
            [byte_errors] * len(self.of_bytes) + [errors] * len(self.of_words), axis=1
        )
        inverse, active_ids = pd.factorize(
            np.concatenate(self.of_bytes + self.of_words)
        )
        return active_ids, np.stack(
            [np.bincount(inverse, row) for row in feature_errors]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF for language identification. It is picklable and uses 1 MB per language."""

    languages: tuple[str, ...]
    lexicon: _Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @property
    def _portion_bytes(self) -> int:
        """The chunk size in bytes, scaled down because memory usage grows with the number of languages."""
        return (16 << 20) // max(len(self.languages), 4)

    def _posteriors(self, words: Words) -> np.ndarray:
        word_ids, vocabulary = _build_vocabulary(words)
        potentials = _Features(vocabulary, self.lexicon).potentials(self.weights)
        return chain_crf.posteriors(
            potentials.take(word_ids, axis=1), words.offsets, self.transitions
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        words = _extract_words(texts)
        expected_counts = arrays.segment_sums(
            self._posteriors(words), words.offsets, np.float64
        )
        labels = np.where(
            np.diff(words.offsets) > 0,
            expected_counts.argmax(axis=0),
            len(self.languages),
        )
        scores = expected_counts.max(axis=0) / np.maximum(
            expected_counts.sum(axis=0), 0.5
        )
        return arrays.struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(labels),
            score=scores.round(4),
        )

    def _segment(self, texts: pa.Array) -> pa.Array:
        words = _extract_words(texts)
        labels = self._posteriors(words).argmax(axis=0)
        text_ids = arrays.segment_ids(np.diff(words.offsets))
        first_words = arrays.run_starts(text_ids * len(self.languages) + labels)
        last_words = np.append(first_words, len(labels))[1:] - 1
        char_offsets = arrays.lengths_to_offsets((words.data & 0xC0) != 0x80)
        text_starts = char_offsets[
            arrays.get_bytes_and_offsets(texts)[1][text_ids[first_words]]
        ]
        spans = arrays.struct_array(
            lang=pa.array(self.languages).take(labels[first_words]),
            start=char_offsets[words.starts[first_words]] - text_starts,
            end=char_offsets[words.starts[last_words] + words.lengths[last_words]]
            - text_starts,
        )
        return arrays.list_array(spans, np.searchsorted(first_words, words.offsets))

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the dominant language (`lang_pred`) and its expected fraction of the words (`score`)."""
        return map_texts(
            text,
            self._judge,
            "struct<lang_pred:string,score:double>",
            self._portion_bytes,
        )

    def segments(self, text: Column | str) -> Column:
        """Return spans (lang, start, end) of words with the same predicted language, in code points, end exclusive."""
        return map_texts(
            text,
            self._segment,
            "array<struct<lang:string,start:bigint,end:bigint>>",
            self._portion_bytes,
        )


def _generate_code_switched_batches(
    words_by_language: list[np.ndarray], seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches (words, languages, offsets) of synthetic texts built from real word runs in random languages."""
    rng = np.random.default_rng(seed)
    sizes = np.array([len(words) for words in words_by_language])
    word_ids = np.concatenate(words_by_language)
    language_offsets = arrays.lengths_to_offsets(sizes)
    for _ in range(_TRAINING_STEPS * max(1, len(sizes) // 8)):
        run_labels = rng.choice(
            np.flatnonzero(sizes), _TEXTS_PER_BATCH * _RUNS_PER_TEXT
        )
        lengths = np.minimum(
            rng.integers(1, _MAX_RUN_WORDS + 1, len(run_labels)), sizes[run_labels]
        )
        starts = language_offsets[run_labels] + rng.integers(
            sizes[run_labels] - lengths + 1
        )
        offsets = arrays.lengths_to_offsets(lengths)[::_RUNS_PER_TEXT]
        yield word_ids[arrays.concat_ranges(starts, lengths)], np.repeat(
            run_labels, lengths
        ), offsets


def train_language_model(
    labelled: DataFrame, sample: SampleLimit = SampleLimit(2000, 6 << 20)
) -> LanguageModel:
    """Train the CRF on a bounded sample of rows (doc_id, text, lang), using Adagrad on the conditional likelihood.

    Labels are per document, so code-switched training texts are synthesized by concatenating runs of words.
    Rows with a null ID or language are ignored. Without training data, the model predicts `und` for every text.
    """
    training_data = labelled_sample(
        labelled, labelled.select("doc_id", col("lang").alias("label")), sample
    )
    text_labels, languages = pd.factorize(training_data["label"].to_numpy())
    languages = tuple(languages) or (UNDETERMINED,)
    words = _extract_words(training_data["text"].combine_chunks())
    word_ids, vocabulary = _build_vocabulary(words)
    word_labels = np.repeat(text_labels, np.diff(words.offsets))
    words_by_language = [
        word_ids[word_labels == language] for language in range(len(languages))
    ]

    lexicon = _Lexicon.of(vocabulary, words_by_language)
    weights = np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32)
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    for batch, labels, offsets in (
        _generate_code_switched_batches(words_by_language, sample.seed)
        if len(word_ids)
        else ()
    ):
        features = _Features(vocabulary.take(batch), lexicon)
        errors, transition_grad = chain_crf.forward_backward(
            features.potentials(weights), offsets, transitions
        )
        errors[labels, np.arange(len(labels))] -= 1
        non_initial = np.delete(np.arange(len(labels)), offsets[:-1])
        np.subtract.at(
            transition_grad, (labels[non_initial - 1], labels[non_initial]), 1
        )

        active_ids, weight_grad = features.gradient(errors)
        weight_accumulator[:, active_ids] += weight_grad**2
        weights[:, active_ids] -= (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_accumulator[:, active_ids])
        )
        transition_accumulator += transition_grad**2
        transitions -= (
            _LEARNING_RATE * transition_grad / np.sqrt(transition_accumulator)
        )
    return LanguageModel(languages, lexicon, weights, transitions)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each input row, using every word of its text. Requires no shuffle.

    Null texts and texts without letters get `und` with score 0. Ties are broken by ascending language name.
    """
    return documents.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the unmodified documents whose dominant language accounts for at least `min_score` of the words.

    If `languages` is given, it must include that language. Null texts and texts without letters are always dropped.
    """
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    predictions = documents.select(
        struct("*").alias("document"), model.predict("text").alias("found")
    )
    passes_filter = col("found.lang_pred").isin(allowed_languages) & (
        col("found.score") >= min_score
    )
    return predictions.where(passes_filter).select("document.*")
