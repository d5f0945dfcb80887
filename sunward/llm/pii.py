"""PII detection in text: regex rules for the standard formats, and a semi-Markov CRF for the rest.

The CRF processes every line in full. It scores each candidate span as a whole, using its shape, digit count,
checksum and context, and jointly predicts the span boundaries and entity types of a line. This detects
spelled-out email addresses, national phone formats, IPv6, account and social security numbers, street addresses,
birth dates and names that follow a cue such as a title.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from random import Random

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from sunward.llm import arrays
from sunward.llm.pii_examples import luhn_sum, generate_synthetic_lines
from sunward.llm.sampling import SampleLimit, labelled_sample
from sunward.llm.semi_crf import Candidates, Entities, SemiCRF
from sunward.llm.spans import SPANS_SCHEMA, Rule, Span, rule_spans, span_array
from sunward.llm.texts import map_texts


def _digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = _digits(match)
    return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


# The lookbehinds and possessive quantifiers do not affect what matches. They keep the search linear on long runs.
RULES = (
    Rule(
        "email",
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
    ),
    Rule(
        "ip",
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip_address,
    ),
    Rule(
        "card",
        "[0-9]([ -]?[0-9]){13}",
        re.compile("[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
    ),
    Rule(
        "phone",
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
)
KINDS = (
    *(rule.kind for rule in RULES),
    "ssn",
    "iban",
    "address",
    "birth_date",
    "person",
)

_MAX_TOKENS = 16
_FEATURE_BITS = 18
_LINES_PER_BATCH = 50
_MAX_WORD_CHARACTERS = 80
_CHARACTERS_PER_CHUNK = 256 << 10
_TOKENS_PER_BLOCK = 1 << 15
_POSITION_WEIGHTS = arrays.mix64(
    np.arange(1, _MAX_TOKENS + 1, dtype=np.uint64)
) | np.uint64(1)
# Matches lines that may contain PII, so that they are not used as non-entity text in training.
_PII_HINT_PATTERN = re.compile(
    r"[0-9@]|(?:Mrs?|Ms|Mme|Dr|Prof|Herr|Frau|Sra?)[. ]|(?i:[\[(]at[\])]| dot |name(?::| is))"
)
_LINE_PATTERN = re.compile(r"\S[^\n]*")
_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_EMAIL_SEPARATOR_WORDS = ("at", "dot")
_AT_SIGN_HASHES = (zlib.crc32(b"@"), zlib.crc32(b"at"))


class Tagger(SemiCRF):
    """The PII CRF. `plain_words` records whether any training entity consisted only of plain lowercase words."""

    def __init__(self, plain_words: bool):
        super().__init__(len(KINDS) + 1, _MAX_TOKENS, 1 << _FEATURE_BITS)
        self.plain_words = plain_words


def _is_informative_token(token: str) -> bool:
    return (
        token in ("@", *_EMAIL_SEPARATOR_WORDS)
        or token.isalnum()
        and not (token.isalpha() and token.islower())
    )


def _token_attributes(token: str) -> tuple[int, ...]:
    """Return hashes of a token's three shapes, from fine to coarse, followed by the flags that `_Tokens` unpacks."""
    is_word = token.isalnum()
    is_number = token.isascii() and token.isdigit()
    if not is_word or token.lower() in _EMAIL_SEPARATOR_WORDS:
        shapes = [token.lower()] * 3
    elif is_number:
        shapes = ["9" * min(len(token), 24), "9", "w"]
    elif token.isalpha():
        shapes = [
            "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
        ] * 2 + ["w"]
    elif token[:2].isalpha() and token[2:4].isdigit() and token.isupper():
        shapes = [f"AA99:{min(len(token) // 4, 8)}", "AA99", "w"]
    else:
        shapes = ["A9" if token.isupper() else "a9", "a9", "w"]
    hashes = [zlib.crc32(shape.encode()) for shape in shapes]
    is_over_255 = is_number and (len(token) > 3 or int(token) > 255)
    return (
        *hashes,
        is_word or token in "+(",
        is_word,
        _is_informative_token(token),
        is_over_255,
    )


def _canonical_token(token: str) -> str:
    """Return a canonical token with the same attributes. Nearly all words map to "a" or "Aa"."""
    if not token.isalpha() or token.lower() in _EMAIL_SEPARATOR_WORDS:
        return token
    return (
        "a"
        if token.islower()
        else "Aa" if token[0].isupper() and not token.isupper() else token
    )


def _token_bounds(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets, in code points, of the tokens that `_TOKEN_PATTERN` matches."""
    counts = np.bincount(code_points)
    distinct = np.flatnonzero(counts)

    def build_mask(predicate: Callable[[str], bool]) -> np.ndarray:
        lookup = np.zeros(len(counts), bool)
        lookup[distinct] = [predicate(chr(code_point)) for code_point in distinct]
        return lookup[code_points]

    in_word = build_mask(str.isalnum)
    in_token = ~build_mask(str.isspace)
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    return (
        np.flatnonzero(in_token & is_boundary[:-1]),
        np.flatnonzero(in_token & is_boundary[1:]) + 1,
    )


def _token_attribute_matrix(
    text: str, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column per token with its word hash and attributes. Each distinct token is processed once."""
    token_bytes = arrays.binary_array(
        code_points[arrays.concat_ranges(starts, ends - starts)],
        arrays.lengths_to_offsets(ends - starts),
    )
    encoded = token_bytes.dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    example_idx = np.zeros(len(encoded.dictionary), np.int64)
    example_idx[token_ids] = np.arange(len(starts))
    tokens = [
        text[start:end]
        for start, end in zip(starts[example_idx].tolist(), ends[example_idx].tolist())
    ]
    word_hashes = np.array(
        [zlib.crc32(token.lower().encode()) for token in tokens], np.uint32
    )
    canonical_vocab: dict[str, int] = {}
    canonical_ids = [
        canonical_vocab.setdefault(_canonical_token(token), len(canonical_vocab))
        for token in tokens
    ]
    attributes = np.fromiter(map(_token_attributes, canonical_vocab), (np.uint32, 7))
    return np.vstack([word_hashes, attributes[canonical_ids].T]).take(token_ids, axis=1)


def _hash_templates(templates: Mapping[int, Sequence[np.ndarray]]) -> np.ndarray:
    """Return one row of hashed feature ids per feature template."""
    rows = []
    for template_id, parts in templates.items():
        combined = sum(
            part.astype(np.uint64, copy=False) * weight
            for part, weight in zip(parts, _POSITION_WEIGHTS)
        )
        rows.append(arrays.hash_features(template_id, combined, _FEATURE_BITS))
    return np.array(rows, np.int32)


class _Tokens:
    """A tokenized batch of lines, with prefix sums for computing any span's features in constant time."""

    def __init__(self, lines: Sequence[str], plain_words: bool):
        text = "\n".join(lines)
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.origins = arrays.lengths_to_offsets([len(line) + 1 for line in lines])
        self.starts, self.ends = _token_bounds(code_points)
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.stretch = arrays.segment_ids(np.diff(self.offsets))

        attributes = _token_attribute_matrix(text, code_points, self.starts, self.ends)
        self._word = attributes[0]
        self._shapes = attributes[1:4]
        self._can_open, self._can_close, is_informative, is_over_255 = attributes[
            4:
        ].astype(bool)
        self._telling = arrays.lengths_to_offsets(is_informative | plain_words)
        self._over_255 = arrays.lengths_to_offsets(is_over_255)
        self._at_signs = arrays.lengths_to_offsets(np.isin(self._word, _AT_SIGN_HASHES))
        self._glued = np.zeros(len(self.starts) + 1, np.uint64)
        self._glued[1:-1] = self.starts[1:] == self.ends[:-1]

        values = code_points - ord("0")
        digit_positions = np.flatnonzero(values <= 9)
        digits = values[digit_positions].astype(np.int64)
        doubled = 2 * digits - 9 * (digits > 4)
        parity = np.arange(len(digit_positions)) % 2
        self._digits = np.append(
            np.searchsorted(digit_positions, self.starts), len(digit_positions)
        )
        self._luhn = np.stack(
            [
                arrays.lengths_to_offsets(np.where(parity == p, doubled, digits))
                for p in (0, 1)
            ]
        )

    def _beside(
        self, values: np.ndarray, tokens: np.ndarray, distance: int
    ) -> np.ndarray:
        """Return the value `distance` tokens away from each token, or 0 if that falls outside its line."""
        line_idx = self.stretch[tokens]
        neighbour = tokens + distance
        in_bounds = (neighbour >= self.offsets[line_idx]) & (
            neighbour < self.offsets[line_idx + 1]
        )
        return values.take(neighbour, mode="clip") * in_bounds

    def _opening_features(self, first: np.ndarray) -> np.ndarray:
        prev_word = self._beside(self._word, first, -1)
        prev2_word = self._beside(self._word, first, -2)
        left_context = (self._beside(self._shapes[1], first, -1), self._glued[first])
        prev2_shape = (
            self._beside(self._shapes[1], first, -2)
            * self._glued[np.maximum(first - 1, 0)]
        )
        word_templates = {
            9: (self._word[first],),
            12: (prev_word,),
            13: (prev2_word,),
            14: (prev2_word, prev_word),
        }
        return _hash_templates(
            word_templates | {15: left_context, 17: (*left_context, prev2_shape)}
        )

    def _closing_features(self, last: np.ndarray) -> np.ndarray:
        right_context = (self._beside(self._shapes[1], last, 1), self._glued[last + 1])
        next2_shape = self._beside(self._shapes[1], last, 2) * self._glued.take(
            last + 2, mode="clip"
        )
        return _hash_templates(
            {
                10: (self._word[last],),
                16: right_context,
                18: (*right_context, next2_shape),
            }
        )

    def _inner_features(
        self, first: np.ndarray, last: np.ndarray, shapes: np.ndarray
    ) -> np.ndarray:
        fine, coarse, coarsest = shapes
        low = self._digits[first]
        high = self._digits[last + 1]
        n_digits = np.minimum(high - low, 40)
        passes_luhn = (self._luhn[high & 1, high] - self._luhn[high & 1, low]) % 10 == 0
        has_large_number = self._over_255[last + 1] > self._over_255[first]
        has_at_sign = self._at_signs[last + 1] > self._at_signs[first]
        templates = {
            0: (last - first,),
            1: (fine,),
            2: (coarse,),
            3: (coarsest,),
            4: (coarse, n_digits),
            5: (coarse, has_large_number),
            6: (n_digits, passes_luhn),
            7: (n_digits >= 14, passes_luhn),
            8: (fine, passes_luhn),
            11: (self._word[np.maximum(last - 1, first)], self._glued[last]),
            19: (has_at_sign,),
        }
        return _hash_templates(templates)

    def candidates(
        self,
        max_weights: np.ndarray | None = None,
        thresholds: np.ndarray | None = None,
    ) -> Iterator[Candidates]:
        """Yield batches of candidate spans whose first and last tokens are valid entity boundaries.

        Spans of only plain lowercase words are included only if `plain_words` was set.

        Given each feature's maximum weight and each span length's minimum score threshold, spans whose
        `max_weights` sum to less than their threshold are pruned: they cannot be part of an optimal labelling
        under any label.
        """
        for start in range(0, len(self.starts), _TOKENS_PER_BLOCK):
            low = max(start - _MAX_TOKENS + 1, 0)
            stop = min(start + _TOKENS_PER_BLOCK, len(self.starts))
            block = np.arange(low, stop)
            # Compute boundary features once and reuse them for all spans that share that boundary.
            opening = self._opening_features(block)
            closing = self._closing_features(block)
            if max_weights is not None:
                max_opening = max_weights.take(opening).sum(axis=0)
                max_closing = max_weights.take(closing).sum(axis=0)
            line_idx = self.stretch[low:stop]
            informative_cumsum = self._telling[low : stop + 1]
            can_open = self._can_open[low:stop]
            can_close = self._can_close[low:stop] & (block >= start)
            shapes_with_spacing = (
                self._shapes[:, low:stop] + self._glued[low + 1 : stop + 1]
            )
            shapes = self._shapes[:, low:stop] * _POSITION_WEIGHTS[0]
            for lag in range(min(_MAX_TOKENS, len(block))):
                n_spans = len(block) - lag
                if lag:
                    shapes[:, lag:] += (
                        shapes_with_spacing[:, :n_spans] * _POSITION_WEIGHTS[lag]
                    )
                is_valid = (
                    can_open[:n_spans]
                    & can_close[lag:]
                    & (line_idx[:n_spans] == line_idx[lag:])
                )
                first = np.flatnonzero(
                    is_valid
                    & (informative_cumsum[lag + 1 :] > informative_cumsum[:n_spans])
                )
                last = first + lag
                inner = self._inner_features(
                    low + first, low + last, shapes.take(last, axis=1)
                )
                if max_weights is not None:
                    is_viable = (
                        max_weights.take(inner).sum(axis=0)
                        + max_opening[first]
                        + max_closing[last]
                        >= thresholds[lag]
                    )
                    first = first[is_viable]
                    last = last[is_viable]
                    inner = inner[:, is_viable]
                features = np.concatenate([inner, opening[:, first], closing[:, last]])
                yield Candidates(low + last, np.full(len(last), lag + 1), features)


def _build_training_batch(
    lines: Sequence[tuple[str, Sequence[Span]]], plain_words: bool
) -> tuple[np.ndarray, Candidates, Entities]:
    tokens = _Tokens([line for line, _ in lines], plain_words)
    candidates = Candidates.joined(tokens.candidates())
    spans = [
        (line_start + start, line_start + end, KINDS.index(kind) + 1)
        for line_start, (_, gold_spans) in zip(tokens.origins, lines)
        for kind, start, end in gold_spans
    ]
    start, end, label = np.array(spans, np.int64).reshape(-1, 3).T
    last = np.searchsorted(tokens.starts, end) - 1
    length = last + 1 - np.searchsorted(tokens.ends, start, side="right")
    is_candidate = np.isin(
        last << 32 | length, candidates.end << 32 | candidates.length
    )
    return (
        tokens.offsets,
        candidates,
        Entities(last[is_candidate], length[is_candidate], label[is_candidate]),
    )


def train_tagger(
    documents: DataFrame,
    annotated: Sequence[tuple[str, Sequence[Span]]] = (),
    n_made_up: int = 10_000,
    sample: SampleLimit = SampleLimit(300, 2 << 20),
    epochs: int = 1,
) -> Tagger:
    """Train the CRF on any `annotated` lines plus `n_made_up` synthetic lines.

    Synthetic lines embed generated entities in context words sampled from the documents. Sampled lines that might
    contain PII are excluded. If there are no documents, the context words are synthetic too.
    """
    sampled = labelled_sample(
        documents, documents.select("doc_id", lit("any").alias("label")), sample
    )
    clean_lines = [
        line
        for text in sampled["text"].to_pylist()
        for line in text.splitlines()
        if not _PII_HINT_PATTERN.search(line)
    ]
    words = [
        word
        for line in clean_lines
        for word in line.split()
        if len(word) <= _MAX_WORD_CHARACTERS
    ]
    lines = [
        *generate_synthetic_lines(words, n_made_up, sample.seed),
        *(example for example in annotated if example[0].strip()),
    ]
    Random(sample.seed).shuffle(lines)
    entities = (line[start:end] for line, spans in annotated for _, start, end in spans)
    tagger = Tagger(
        plain_words=any(
            not any(map(_is_informative_token, _TOKEN_PATTERN.findall(entity)))
            for entity in entities
        )
    )
    batches = (
        lines[start : start + _LINES_PER_BATCH]
        for start in range(0, len(lines), _LINES_PER_BATCH)
    )
    tagger.fit(
        [_build_training_batch(batch, tagger.plain_words) for batch in batches], epochs
    )
    return tagger


def _predict_spans(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    lines = [
        (text_idx, line.start(), line[0])
        for text_idx, text in enumerate(texts.to_pylist())
        for line in _LINE_PATTERN.finditer(text or "")
    ]
    max_weights = tagger.weights.max(axis=1)
    thresholds = tagger.hurdles().min(axis=1)
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    line_lengths = np.array([len(content) for *_, content in lines], np.int64)
    for chunk in arrays.chunk_slices(line_lengths, _CHARACTERS_PER_CHUNK):
        text_indices, line_starts, contents = zip(*lines[chunk])
        tokens = _Tokens(contents, tagger.plain_words)
        candidates = Candidates.joined(
            map(tagger.contenders, tokens.candidates(max_weights, thresholds))
        )
        for last, length, label in zip(*tagger.best_among(tokens.offsets, candidates)):
            line_idx = tokens.stretch[last]
            shift = line_starts[line_idx] - tokens.origins[line_idx]
            span = Span(
                KINDS[label - 1],
                tokens.starts[last - length + 1] + shift,
                tokens.ends[last] + shift,
            )
            spans_by_text[text_indices[line_idx]].append(span)
    return spans_by_text


def _detect_pii_spans(text: Column | str, tagger: Tagger) -> Column:
    def detect_batch(texts: pa.Array) -> pa.Array:
        rule_matches = rule_spans(texts, RULES)
        predictions = _predict_spans(texts, tagger)
        return arrays.struct_array(
            rule_spans=span_array(rule_matches, KINDS),
            tagged_spans=span_array(predictions, KINDS),
            spans=span_array(map(chain, rule_matches, predictions), KINDS),
        )

    return map_texts(
        text,
        detect_batch,
        f"struct<rule_spans:{SPANS_SCHEMA},tagged_spans:{SPANS_SCHEMA},spans:{SPANS_SCHEMA}>",
        8 << 20,
    )


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return one row (doc_id, text, rule_spans, tagged_spans, spans) per input row, without a shuffle.

    `spans` is the union of `rule_spans` and `tagged_spans`, ready for `redact`. All three are sorted by start and
    then by `KINDS` order, and spans from different detectors may overlap. Null or empty text has no spans. Ties
    between labellings are broken in favour of the earlier kind and the shorter span.
    """
    detections = documents.select(
        "doc_id", "text", _detect_pii_spans("text", tagger).alias("found")
    )
    return detections.select("doc_id", "text", "found.*")
