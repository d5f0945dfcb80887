"""Secret detection using regex rules for known formats and randomness tests for keys of any format.

Each long token is tested against the alphabet of its inferred encoding. Passing is weak evidence for a short
token and strong evidence for a long one, so detection thresholds are calibrated over the whole corpus for each
stratum (encoding and length band). For each token, decoys of the same length and alphabet are sampled from its
document's background text and tested the same way. The decoys that pass estimate the number of false positives,
and each stratum uses the most permissive threshold that stays within the false discovery rate (FDR). This is the
Benjamini-Hochberg procedure with empirical p-values from the decoys. It assumes that benign tokens resemble
their background text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    get,
    inline,
    lit,
    struct,
    transform,
)

from sunward.llm import arrays
from sunward.llm.randomness import (
    ENCODINGS,
    RandomnessTests,
    TokenEncoding,
    infer_encoding,
)
from sunward.llm.spans import (
    SPANS_SCHEMA,
    Rule,
    sort_spans,
    rule_spans,
    span_array,
    iter_matching_texts,
)
from sunward.llm.texts import map_texts
from sunward.sources.scratch import materialize

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        re.compile(_ASSIGNMENT_PATTERN, re.ASCII),
        lambda match: len(match[2]) >= 6,
    ),
    Rule("access", "AKIA", re.compile("AKIA[A-Z0-9]{16,}")),
    Rule("hex", "[0-9a-f]{24}", re.compile("[0-9a-f]{24,}")),
)
_RANDOM_KINDS = [f"random_{encoding.name}" for encoding in ENCODINGS]
KINDS = (*(rule.kind for rule in RULES), *dict.fromkeys(_RANDOM_KINDS))

# Minimum token length of each band. Decoy length is capped at the last value, which is conservative.
_LENGTH_BANDS = np.array([16, 20, 24, 32, 48, 96])
_LONG_TOKEN_PATTERN = re.compile(f"[A-Za-z0-9+/_-]{{{_LENGTH_BANDS[0]},}}")
# Subtokens are also tested, splitting first on path separators and then on identifier separators.
_SUBTOKEN_PATTERNS = [
    re.compile(f"[{alphabet}]{{{_LENGTH_BANDS[0]},}}")
    for alphabet in ("A-Za-z0-9_-", "A-Za-z0-9")
]
_BASE64_RUN_PATTERN = re.compile(f"[A-Za-z0-9+/]{{{_LENGTH_BANDS[0]},}}")
_DECOYS_PER_TOKEN = 32
# P-values are quantized to a non-randomness score (the `doubt` field), with four levels per power of ten.
# A token fails if it scores at or above the rejection level.
_LEVELS_PER_DECADE = 4
_REJECTION_LEVEL = 4 * _LEVELS_PER_DECADE
_SYMBOLS_PER_CHUNK = 1 << 19
_CANDIDATES_SCHEMA = "array<struct<start:bigint,end:bigint,encoding:bigint,band:bigint,doubt:bigint,is_decoy:boolean>>"


class _Token(NamedTuple):
    """A token to test. `whole` is the index of its parent token, or -1 if it has none."""

    text_number: int
    start: int
    content: str
    encoding: int
    whole: int


def _extract_tokens(texts: dict[int, str]) -> list[_Token]:
    tokens: list[_Token] = []

    def add_tokens(text_index: int, match: re.Match, parent_index: int) -> None:
        encoding_id = infer_encoding(match[0])
        if encoding_id is None:
            runs = (
                run
                for run in _BASE64_RUN_PATTERN.finditer(match.string, *match.span())
                if not run[0].isalnum()
            )
            tokens.extend(
                _Token(
                    text_index,
                    run.start(),
                    run[0],
                    infer_encoding(run[0]),
                    parent_index,
                )
                for run in runs
            )
        else:
            tokens.append(
                _Token(text_index, match.start(), match[0], encoding_id, parent_index)
            )
            parent_index = len(tokens) - 1
        subtoken_pattern = next(
            (
                pattern
                for pattern in _SUBTOKEN_PATTERNS
                if not pattern.fullmatch(match[0])
            ),
            None,
        )
        for submatch in (
            subtoken_pattern.finditer(match.string, *match.span())
            if subtoken_pattern
            else ()
        ):
            add_tokens(text_index, submatch, parent_index)

    for text_index, text in texts.items():
        for match in _LONG_TOKEN_PATTERN.finditer(text):
            add_tokens(text_index, match, parent_index=-1)
    return tokens


def _nonrandomness_scores(
    encoding: TokenEncoding, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    p_values = RandomnessTests(
        encoding, symbols, arrays.lengths_to_offsets(lengths)
    ).combined()
    return np.minimum(
        -_LEVELS_PER_DECADE * np.log10(np.clip(p_values, 1e-300, 1)), _REJECTION_LEVEL
    ).astype(np.int8)


def _score_tokens_and_decoys(
    encoding: TokenEncoding, tokens: list[_Token], background_texts: dict[int, bytes]
) -> Iterator[np.ndarray]:
    """Yield chunks of non-randomness scores with one row per token: its own score, then its decoys' scores."""
    text_indices, pool_ids = np.unique(
        [token.text_number for token in tokens], return_inverse=True
    )
    # If there is no background text in this alphabet, the decoys repeat a single character and fail the tests.
    pools = [
        encoding.transcribe(background_texts[index]) or encoding.alphabet[:1]
        for index in text_indices
    ]
    pool_symbols = encoding.symbols(b"".join(pools))
    pool_offsets = arrays.lengths_to_offsets([*map(len, pools)])
    lengths = np.array([len(token.content) for token in tokens])
    for chunk in arrays.chunk_slices(
        lengths * (1 + _DECOYS_PER_TOKEN), _SYMBOLS_PER_CHUNK
    ):
        token_bytes = [token.content.encode() for token in tokens[chunk]]
        token_scores = _nonrandomness_scores(
            encoding, encoding.symbols(b"".join(token_bytes)), lengths[chunk]
        )

        seeds = np.array([*map(zlib.crc32, token_bytes)], np.uint64)[
            :, None
        ] * np.uint64(_DECOYS_PER_TOKEN)
        decoy_starts = arrays.mix64(
            seeds + np.arange(_DECOYS_PER_TOKEN, dtype=np.uint64)
        ).ravel() >> np.uint64(32)
        decoy_lengths = np.repeat(
            np.minimum(lengths[chunk], _LENGTH_BANDS[-1]), _DECOYS_PER_TOKEN
        )
        source_pool_ids = np.repeat(
            np.repeat(pool_ids[chunk], _DECOYS_PER_TOKEN), decoy_lengths
        )
        positions = (
            pool_offsets[source_pool_ids]
            + arrays.concat_ranges(decoy_starts.view(np.int64), decoy_lengths)
            % np.diff(pool_offsets)[source_pool_ids]
        )
        yield np.column_stack(
            [
                token_scores,
                _nonrandomness_scores(
                    encoding, pool_symbols[positions], decoy_lengths
                ).reshape(-1, _DECOYS_PER_TOKEN),
            ]
        )


def _find_random_candidates(texts: pa.Array) -> pa.Array:
    """Return each text's tokens and decoys that pass the tests. A subtoken counts only if its ancestors fail."""
    matching_texts = dict(iter_matching_texts(texts, _LONG_TOKEN_PATTERN.pattern))
    background_texts = {
        index: _LONG_TOKEN_PATTERN.sub("", text).encode()
        for index, text in matching_texts.items()
    }
    tokens = _extract_tokens(matching_texts)
    token_metadata = [
        (
            token.text_number,
            token.start,
            len(token.content),
            token.encoding,
            token.whole,
        )
        for token in tokens
    ]
    text_indices, starts, lengths, encoding_ids, parent_indices = (
        np.array(token_metadata, np.int64).reshape(-1, 5).T
    )

    scores = np.empty((len(tokens), 1 + _DECOYS_PER_TOKEN), np.int8)
    for encoding_id in np.unique(encoding_ids):
        indices = np.flatnonzero(encoding_ids == encoding_id)
        scores[indices] = np.concatenate(
            [
                *_score_tokens_and_decoys(
                    ENCODINGS[encoding_id],
                    [tokens[index] for index in indices],
                    background_texts,
                )
            ]
        )
    has_passing_ancestor = np.zeros(len(tokens), bool)
    for _ in _SUBTOKEN_PATTERNS:
        has_passing_ancestor = (parent_indices >= 0) & (
            has_passing_ancestor | (scores[:, 0] < _REJECTION_LEVEL)
        )[parent_indices]
    scores[has_passing_ancestor] = _REJECTION_LEVEL

    token_indices, trial_indices = np.nonzero(scores < _REJECTION_LEVEL)
    candidates = arrays.struct_array(
        start=starts[token_indices],
        end=(starts + lengths)[token_indices],
        encoding=encoding_ids[token_indices],
        band=np.searchsorted(_LENGTH_BANDS, lengths[token_indices], side="right") - 1,
        doubt=scores[token_indices, trial_indices].astype(np.int64),
        is_decoy=trial_indices > 0,
    )
    return arrays.list_array(
        candidates,
        np.searchsorted(text_indices[token_indices], np.arange(len(texts) + 1)),
    )


def _scan(texts: pa.Array) -> pa.Array:
    return arrays.struct_array(
        rule_spans=span_array(rule_spans(texts, RULES), KINDS),
        passed=_find_random_candidates(texts),
    )


def _compute_fdr_thresholds(
    scanned: DataFrame, false_discovery_rate: float
) -> list[int]:
    """Return each stratum's maximum accepted score, or -1 if none, ordered by encoding and then band.

    Only one value per stratum is collected to the driver.
    """
    cumulative_window = Window.partitionBy("encoding", "band").orderBy("doubt")
    expected_false_positives = (
        1 + F.sum("decoys").over(cumulative_window)
    ) / _DECOYS_PER_TOKEN
    thresholds = (
        scanned.select(inline("passed"))
        .groupBy("encoding", "band", "doubt")
        .agg(
            count_if("is_decoy").alias("decoys"),
            count_if(~col("is_decoy")).alias("tokens"),
        )
        .withColumn(
            "is_safe",
            expected_false_positives
            <= false_discovery_rate * F.sum("tokens").over(cumulative_window),
        )
        .where("is_safe")
        .groupBy("encoding", "band")
        .agg(F.max("doubt"))
    )
    max_scores = [[-1] * len(_LENGTH_BANDS) for _ in ENCODINGS]
    for encoding_id, band, score in thresholds.collect():
        max_scores[encoding_id][band] = score
    return list(chain.from_iterable(max_scores))


def find_secrets(documents: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Scan for secrets and return one (doc_id, rule_spans, random_spans, spans) row per input row.

    `spans` is the union of `rule_spans` and `random_spans`. All three are sorted by start and then by `KINDS`
    order, and spans of different kinds may overlap. Null or empty texts have no spans.

    Texts are read once and never shuffled. Duplicate rows each count toward the thresholds, and tokens with the
    same score in a stratum are accepted or rejected together. Empty input produces an empty result.
    """
    scan_result = map_texts(
        "text", _scan, f"struct<rule_spans:{SPANS_SCHEMA},passed:{_CANDIDATES_SCHEMA}>"
    )
    scanned = materialize(
        documents.select("doc_id", scan_result.alias("found")).select(
            "doc_id", "found.*"
        )
    )
    thresholds = lit(_compute_fdr_thresholds(scanned, false_discovery_rate))

    def is_finding(candidate: Column) -> Column:
        stratum = (candidate["encoding"] * len(_LENGTH_BANDS) + candidate["band"]).cast(
            "int"
        )
        return ~candidate["is_decoy"] & (candidate["doubt"] <= get(thresholds, stratum))

    def to_span(candidate: Column) -> Column:
        kind = get(lit(_RANDOM_KINDS), candidate["encoding"].cast("int"))
        return struct(
            kind.alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
        )

    return scanned.withColumn(
        "random", transform(F.filter("passed", is_finding), to_span)
    ).select(
        "doc_id",
        "rule_spans",
        sort_spans(col("random"), KINDS).alias("random_spans"),
        sort_spans(concat("rule_spans", "random"), KINDS).alias("spans"),
    )
