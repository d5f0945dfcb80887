"""Split conversations into training windows that fit a token budget.

A window contains the system turn, a short overlap with the previous window, and as many new turns as fit, based on
prefix sums of token counts. The loss mask covers only new assistant turns, so each is trained on exactly once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunward.llm import arrays
from sunward.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    parse_turns,
    format_role_line,
    unescape,
)
from sunward.llm.texts import CHUNK_BYTES, sanitize_text
from sunward.llm.tokenizer import Encoder, encoder_for
from sunward.operators.joins import broadcast_if_small
from sunward.operators.prefix_sums import exclusive_prefix_sum
from sunward.session import ship_package

_WINDOWS_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_repeated int, n_new int, text string, "
    "loss_spans array<struct<start:bigint,end:bigint>>, input_ids array<int>, loss_mask array<boolean>, "
    "over_budget boolean, n_windows int"
)
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)
_AUDIT_INPUT_COLUMNS = ["conv_id", "first_turn", "n_repeated", "text", "loss_spans"]
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the size of a window and on the history it repeats.

    A new window also starts every `turns_per_task` turns, so long conversations can be distributed across tasks.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 512
    turns_per_task: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.turns_per_task:
            raise ValueError("The history must be shorter than the turns of one task.")

    def windows(
        self, token_counts: list[int], has_system: bool, start: int
    ) -> Iterator[tuple[list[int], range]]:
        """Yield the indices of the repeated turns and the new turns of each window, beginning at turn `start`.

        History is dropped as needed to fit the first new turn. That turn and the system turn are always included,
        even if they exceed the budget.
        """
        offsets = [0, *accumulate(token_counts)]
        while start < len(token_counts):
            system = [0] if has_system and start else []
            available_tokens = self.tokens - offsets[len(system)]
            history_budget = min(
                self.history_tokens, available_tokens - token_counts[start]
            )
            history_start = bisect_left(
                offsets,
                offsets[start] - history_budget,
                max(start - self.history_turns, len(system)),
                start,
            )
            min_turns = 2 if has_system and not start else 1
            stop = min(
                max(
                    bisect_right(offsets, offsets[history_start] + available_tokens)
                    - 1,
                    start + min_turns,
                ),
                len(token_counts),
            )
            yield system + list(range(history_start, start)), range(start, stop)
            start = stop


class _Turn(NamedTuple):
    """A formatted turn, with the character and token slices that are training targets."""

    text: str
    ids: np.ndarray
    target_text: slice | None
    target_ids: slice | None


def _format_turns(
    turns: list[dict], encoder: Encoder, learn_to_stop: bool
) -> Iterator[_Turn]:
    """Format and tokenize turns. Markers are added separately, so a role or text cannot produce a marker's id."""
    segments = [
        segment
        for turn in turns
        for segment in (format_role_line(turn["role"]), escape(turn["text"]))
    ]
    ids, offsets = encoder.encode(pa.array([*segments, "\n"], pa.string()))
    start_id, end_id = (
        (
            encoder.n_ids + id_offset
            if (token_id := encoder.tokenizer.token_to_id(marker)) is None
            else token_id
        )
        for id_offset, marker in enumerate([TURN_START, TURN_END])
    )
    suffix_ids = np.append(end_id, ids[offsets[-2] :])
    for i, turn in enumerate(turns):
        (role, text), (role_start, text_start, text_end) = (
            segments[2 * i : 2 * i + 2],
            offsets[2 * i : 2 * i + 3],
        )
        prefix = TURN_START + role
        targets = (
            slice(len(prefix), len(prefix) + len(text) + learn_to_stop * len(TURN_END)),
            slice(
                1 + text_start - role_start, 1 + text_end - role_start + learn_to_stop
            ),
        )
        turn_ids = np.concatenate(
            [[start_id], ids[role_start:text_end], suffix_ids], dtype=np.int32
        )
        yield _Turn(
            f"{prefix}{text}{TURN_END}\n",
            turn_ids,
            *(targets if turn["role"] == "assistant" else [None] * 2),
        )


def _build_window(repeated: list[_Turn], new: list[_Turn]) -> dict:
    ids = np.concatenate([turn.ids for turn in repeated + new])
    mask, spans = np.zeros(len(ids), bool), []
    char_offset = sum(len(turn.text) for turn in repeated)
    token_offset = sum(len(turn.ids) for turn in repeated)
    for turn in new:
        if turn.target_text:
            spans.append(
                (
                    char_offset + turn.target_text.start,
                    char_offset + turn.target_text.stop,
                )
            )
            mask[token_offset:][turn.target_ids] = True
        char_offset = char_offset + len(turn.text)
        token_offset = token_offset + len(turn.ids)
    return {
        "n_repeated": len(repeated),
        "n_new": len(new),
        "text": "".join(turn.text for turn in repeated + new),
        "loss_spans": spans,
        "input_ids": ids,
        "loss_mask": mask,
    }


def _iter_windows(
    parts: list[dict], encoder: Encoder, budget: WindowBudget, learn_to_stop: bool
) -> Iterator[dict]:
    formatted = _format_turns(
        [turn for part in parts for turn in part["turns"]], encoder, learn_to_stop
    )
    for part in parts:
        turns = list(islice(formatted, len(part["turns"])))
        has_system = part["turns"][0]["role"] == "system"
        spans = list(
            budget.windows(
                [len(turn.ids) for turn in turns], has_system, part["n_borrowed"]
            )
        )
        is_full_conversation = part["part"] == 0 and len(turns) < budget.turns_per_task
        for repeated, new in spans:
            window = _build_window(
                [turns[index] for index in repeated], turns[new.start : new.stop]
            )
            yield window | {
                "conv_id": part["conv_id"],
                "first_turn": part["part"] * budget.turns_per_task
                + new.start
                - part["n_borrowed"],
                "over_budget": len(window["input_ids"]) > budget.tokens,
                "n_windows": len(spans) if is_full_conversation else None,
            }


def _split_conversations(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Split long conversations into parts and return rows of (key, part, is_borrowed, turn).

    Each part after the first also gets copies of the conversation's first turn and of the preceding history turns,
    flagged with `is_borrowed`.
    """
    counts = turns.groupBy("key").agg(count("*").alias("n"))
    long_keys = broadcast_if_small(
        counts.where(col("n") > budget.turns_per_task).select("key")
    )
    unsplit = turns.select(
        "key",
        lit(0).cast("bigint").alias("part"),
        lit(False).alias("is_borrowed"),
        "turn",
    )
    if long_keys.isEmpty():
        return unsplit

    numbered = exclusive_prefix_sum(
        turns.join(long_keys, "key", "left_semi"), ["key"], ["turn"], lit(1), "number"
    )
    part = expr(f"number div {budget.turns_per_task}")
    index_in_part = col("number") % budget.turns_per_task
    first_turns = numbered.where(col("number") == 0).select("key", "turn")
    later_parts = numbered.where((index_in_part == 0) & (part > 0)).select(
        "key", part.alias("part")
    )
    history = numbered.where(
        index_in_part >= budget.turns_per_task - budget.history_turns
    )
    return (
        unsplit.join(long_keys, "key", "left_anti")
        .union(numbered.select("key", part, lit(False), "turn"))
        .union(history.select("key", part + 1, lit(True), "turn"))
        .union(
            later_parts.join(first_turns, "key").select(
                "key", "part", lit(True), "turn"
            )
        )
    )


def build_training_windows(
    conversations: DataFrame,
    tokenizer: str,
    budget: WindowBudget = WindowBudget(),
    learn_to_stop: bool = False,
) -> DataFrame:
    """Split (conv_id, turn, role, text) rows into windows at turn boundaries. `tokenizer` is from `read_tokenizer`.

    A window has `n_repeated` repeated turns followed by `n_new` turns starting at the zero-based `first_turn`. It is
    returned both as `text` with `loss_spans` in code points and as `input_ids` with a `loss_mask`. The loss covers
    the text of new assistant turns, plus their end markers if `learn_to_stop` is set. Markers missing from the
    tokenizer get the next free ids. Only a conversation's first turn can be its system turn, and only if it has that
    role. `n_windows` is the conversation's window count, or null if it has `turns_per_task` turns or more.

    Text is never truncated: a turn too long for any window gets one flagged `over_budget`. Turns are ordered by
    `turn` with nulls last, then by role and text. A null role or text is treated as empty, duplicate rows count as
    separate turns, and rows with a null `conv_id` form one conversation. Empty input produces no windows.
    """
    schema = to_arrow_schema(StructType.fromDDL(_WINDOWS_SCHEMA))

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_slices(batch["n_bytes"].to_numpy(), CHUNK_BYTES):
                windows = _iter_windows(
                    batch[chunk].to_pylist(),
                    encoder_for(tokenizer),
                    budget,
                    learn_to_stop,
                )
                yield pa.RecordBatch.from_pylist(list(windows), schema)

    ship_package(conversations.sparkSession)
    content_columns = [
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    ]
    turns = conversations.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        struct(isnull("turn").alias("is_unnumbered"), "turn", *content_columns).alias(
            "turn"
        ),
    )
    parts = _split_conversations(turns, budget).groupBy(
        col("key.conv_id").alias("conv_id"), "part"
    )
    return parts.agg(
        sort_array(collect_list("turn")).alias("turns"),
        count_if("is_borrowed").alias("n_borrowed"),
        F.sum(octet_length("turn.text") + len(TURN_START + TURN_END)).alias("n_bytes"),
    ).mapInArrow(split_into_windows, _WINDOWS_SCHEMA)


def _audit_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            totals["loss_chars"] += len(target)
        totals["formatted_chars"] += len(window["text"])
        totals["n_windows"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def _iter_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _audit_colocated_windows(windows: Iterator[dict]) -> Iterator[dict]:
    """Yield an `audit` row for each conversation whose windows are all contiguous, and pass other windows through."""
    for (conv_id, n_windows), group in groupby(
        windows, itemgetter("conv_id", "n_windows")
    ):
        buffered = list(islice(group, n_windows or 0))
        if len(buffered) == n_windows:
            yield {
                "conv_id": conv_id,
                "audit": _audit_conversation(
                    conv_id, sorted(buffered, key=itemgetter("first_turn"))
                ),
            }
        else:
            yield from buffered
        yield from group


def _audit_remaining_windows(rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, audit), windows in groupby(rows, itemgetter("conv_id", "audit")):
        yield from (
            (audit for _ in windows)
            if audit
            else [_audit_conversation(conv_id, windows)]
        )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests from windows to verify that nothing was lost or duplicated.

    `turns_sha256` covers each turn's role and text, both followed by a newline, and `loss_sha256` covers the
    unescaped text of the loss spans. Windows may be in any order, and only those of non-contiguous or very long
    conversations are shuffled. Hashing is sequential, so each of these streams through one task in small batches.
    Duplicate windows show up as mismatched digests or as an extra row.
    """
    input_df = windows.select(*_AUDIT_INPUT_COLUMNS, "n_windows")
    audit_schema = StructType.fromDDL(_AUDIT_SCHEMA)
    partial_schema = (
        windows.select(*_AUDIT_INPUT_COLUMNS)
        .schema.toNullable()
        .add("audit", audit_schema)
    )
    audit_arrow_schema = to_arrow_schema(audit_schema)
    partial_arrow_schema = to_arrow_schema(partial_schema)
    ship_package(windows.sparkSession)
    return (
        input_df.mapInArrow(
            lambda batches: _iter_batches(
                _audit_colocated_windows(_iter_rows(batches)), partial_arrow_schema
            ),
            partial_schema,
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(
            lambda batches: _iter_batches(
                _audit_remaining_windows(_iter_rows(batches)), audit_arrow_schema
            ),
            audit_schema,
        )
    )
