"""Utilities for (kind, start, end) text spans. Offsets are in code points, and `end` is exclusive."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from sunward.llm.texts import sanitize_text

SPANS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Rule(NamedTuple):
    """A detection rule that reports the leftmost non-overlapping matches of `pattern`, filtered by `valid`.

    `hint` is an RE2 prefilter that must match every text with a finding. Other texts skip the slower search.
    """

    kind: str
    hint: str
    pattern: re.Pattern
    valid: Callable[[re.Match], bool] = bool


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return (index, text) pairs for the texts that contain a match for the RE2 pattern."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def rule_spans(texts: pa.Array, rules: Iterable[Rule]) -> list[list[Span]]:
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, prefilter, pattern, is_valid in rules:
        for index, text in iter_matching_texts(texts, prefilter):
            spans_by_text[index] += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match)
            ]
    return spans_by_text


def span_array(
    spans_by_text: Iterable[Iterable[Span]], kinds: Sequence[str]
) -> pa.Array:
    """Build an Arrow array of each text's deduplicated spans, in the same order as `sort_spans`."""

    def sort_key(span: Span) -> tuple[int, int, int]:
        return span.start, kinds.index(span.kind), span.end

    return pa.array(
        [sorted(set(spans), key=sort_key) for spans in spans_by_text], _SPANS_ARROW_TYPE
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the position of their kind in `kinds`, then by end."""

    def sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(kinds)), span["kind"])
        return struct(
            span["start"].alias("start"), kind_rank.alias("place"), span.alias("span")
        )

    return sort_array(transform(spans, sort_key))["span"]


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def count_spans(spans: Column | str, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with `[KIND]`. Spans must be sorted; overlapping spans are merged and keep the first kind."""

    def redact_batch(texts: pa.Array, spans_by_text: pa.Array) -> pa.Array:
        redacted = []
        for content, text_spans in zip(texts.to_pylist(), spans_by_text.to_pylist()):
            parts, cursor = [], 0
            for span in text_spans or ():
                if span["start"] >= cursor:
                    parts += [
                        content[cursor : span["start"]],
                        f"[{span['kind'].upper()}]",
                    ]
                cursor = max(cursor, span["end"])
            redacted.append("".join(parts) + content[cursor:])
        return pa.array(redacted, pa.string())

    return arrow_udf(redact_batch, "string")(sanitize_text(text), spans)
