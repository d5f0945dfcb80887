"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document: each task splits its texts into segments of a few megabytes and writes one
Parquet row (segment, term, frequency, positions) per distinct term in a segment. Building it needs no shuffle,
and posting lists stay short even for the most frequent terms. `positions` holds 32-bit offsets into the segment's
token stream. Each segment also has a row for the empty term, whose positions are the boundaries of the documents
in `doc_ids`.

A search routes each phrase to the segments that contain its rarest term. Within a segment, that term's positions,
minus its offset in the phrase, are intersected with those of the other terms in ascending order of frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    struct,
    translate,
    zeroifnull,
)

from sunward.llm import arrays
from sunward.llm.texts import Words, byte_class, sanitize_text
from sunward.operators.joins import broadcast_if_small, skew_join
from sunward.session import ship_package
from sunward.sources.scratch import materialize, compute_aggregates

# A word is a run of ASCII digits, ASCII letters and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = byte_class(lambda byte: byte >= 0x80 or bytes([byte]).isalnum())
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_BOUNDARY_TERM = ""

_POSTINGS_SCHEMA = "segment bigint, term string, frequency bigint, positions binary, doc_ids array<bigint>"
_MATCHES_SCHEMA = "segment bigint, slot int, doc_id bigint, phrase_id bigint, start bigint, end bigint"
_CANDIDATES_PER_CHUNK = 1 << 20


def tokenize_for_index(text: Column | str) -> Column:
    """Split text into index terms, lowercasing only A-Z. Null text yields an empty array."""
    return regexp_extract_all(
        translate(sanitize_text(text), _UPPER, _LOWER), lit(_WORD_PATTERN), 0
    )


def _build_postings(documents: pa.RecordBatch, segment_id: int) -> pa.RecordBatch:
    words = Words.lowered(documents["text"], _WORD_BYTES)
    encoded = words.spellings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    frequency = np.append(np.bincount(term_ids), len(words.offsets))
    return pa.record_batch(
        {
            "segment": np.full(len(frequency), segment_id),
            "term": pa.concat_arrays([encoded.dictionary, pa.array([_BOUNDARY_TERM])]),
            "frequency": frequency,
            "positions": arrays.binary_array(
                np.append(positions, words.offsets.astype("<u4")),
                arrays.lengths_to_offsets(frequency),
            ),
            "doc_ids": arrays.list_array(
                documents["doc_id"], np.append(np.zeros_like(frequency), len(documents))
            ),
        }
    )


class _Segment:
    """A subset of one segment's posting lists, stored as a single sorted array of (term id, position) keys."""

    def __init__(self, postings: pa.Table):
        self.terms = postings["term"].combine_chunks()
        self.frequency = postings["frequency"].to_numpy()
        self.offsets = arrays.lengths_to_offsets(self.frequency)
        self.positions = (
            arrays.get_bytes_and_offsets(postings["positions"].combine_chunks())[0]
            .view("<u4")
            .astype(np.int64)
        )
        # Key ranges are spaced far enough apart that a key from another posting list, or a sentinel, never matches.
        self._keys = np.concatenate(
            [
                [-1 << 40],
                arrays.segment_ids(self.frequency) << 34 | self.positions,
                [1 << 62],
            ]
        )
        boundary_id = self.terms.index(_BOUNDARY_TERM).as_py()
        self.bounds = self.positions[
            self.offsets[boundary_id] : self.offsets[boundary_id + 1]
        ]
        self.doc_ids = postings["doc_ids"][boundary_id].values

    def first_from(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `position`, or a value past all documents if there is none."""
        return np.minimum(
            self._keys[np.searchsorted(self._keys, (term << 34) + position)]
            - (term << 34),
            1 << 33,
        )

    def last_up_to(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self._keys[
            np.searchsorted(self._keys, (term << 34) + position, side="right") - 1
        ] - (term << 34)

    def intersect(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (phrase index, start) arrays of candidates where every term is within `slop` of its offset.

        Each row of `phrases` holds the term ids of one phrase.
        """
        rarest_first = np.argsort(self.frequency[phrases], axis=1, kind="stable")
        terms = np.take_along_axis(phrases, rarest_first, axis=1)
        for chunk in arrays.chunk_slices(
            self.frequency[terms[:, 0]], _CANDIDATES_PER_CHUNK
        ):
            rarest = terms[chunk, 0]
            phrase_idx = chunk.start + arrays.segment_ids(self.frequency[rarest])
            start = self.positions[
                arrays.concat_ranges(self.offsets[rarest], self.frequency[rarest])
            ]
            start -= rarest_first[phrase_idx, 0]
            for term, offset in zip(terms.T[1:], rarest_first.T[1:]):
                expected = start + offset[phrase_idx]
                is_match = (
                    self.first_from(term[phrase_idx], expected - slop)
                    <= expected + slop
                )
                phrase_idx = phrase_idx[is_match]
                start = start[is_match]
            yield phrase_idx, start

    def tighten(
        self, phrases: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return the minimal in-order spans that begin within `slop` before `start`.

        Each column of the result is (phrase index, start, end).
        """
        n_starts = np.full(len(start), slop + 1)
        phrase_idx = np.repeat(phrase_idx, n_starts)
        end = arrays.concat_ranges(start - slop, n_starts)
        max_end = end + phrases.shape[1] + slop
        for term in phrases.T:
            end = self.first_from(term[phrase_idx], end) + 1
        phrase_idx = phrase_idx[end <= max_end]
        end = end[end <= max_end]
        start = end
        for term in phrases.T[::-1]:
            start = self.last_up_to(term[phrase_idx], start - 1)
        return np.unique(np.stack([phrase_idx, start, end]), axis=1)


def _search_segment(postings: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    segment = _Segment(postings)
    words = queries["words"].combine_chunks()
    lengths = pc.list_value_length(words).to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)
    term_ids = (
        pc.index_in(words.flatten(), segment.terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    has_all_terms = arrays.segment_sums(term_ids < 0, offsets, np.int64) == 0

    match_chunks = [np.empty((3, 0), np.int64)]
    for length in np.unique(lengths[has_all_terms]):
        query_rows = np.flatnonzero(has_all_terms & (lengths == length))
        phrases = term_ids[offsets[query_rows, None] + np.arange(length)]
        for phrase_idx, start in segment.intersect(phrases, slop):
            spans = (
                segment.tighten(phrases, phrase_idx, start, slop)
                if slop
                else [phrase_idx, start, start + length]
            )
            match_chunks.append(np.stack([query_rows[spans[0]], *spans[1:]]))
    query_idx, start, end = np.concatenate(match_chunks, axis=1)
    slot = np.searchsorted(segment.bounds, start, side="right") - 1
    matches = {
        "segment": np.full(len(slot), postings["segment"][0].as_py()),
        "slot": slot.astype(np.int32),
        "doc_id": segment.doc_ids.take(slot),
        "phrase_id": queries["phrase_id"].take(query_idx),
        "start": start - segment.bounds[slot],
        "end": end - segment.bounds[slot],
    }
    return pa.table(matches).filter(end <= segment.bounds[slot + 1])


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index. (segment, slot) uniquely identifies an indexed row, even with null or duplicate ids."""

    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> PhraseIndex:
        """Index every word of every row and write the result to a new directory.

        Null text has no words, and empty input produces an empty index.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for chunk in arrays.chunk_slices(
                    pc.binary_length(batch["text"]).to_numpy(), segment_bytes
                ):
                    yield _build_postings(batch[chunk], next(segment_ids))

        ship_package(documents.sparkSession)
        texts = documents.select(
            col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        )
        texts.mapInArrow(index_partition, _POSTINGS_SCHEMA).write.parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        ship_package(spark)
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return one row (segment, slot, doc_id, n_words) per indexed document."""

        def compute_doc_lengths(positions: pa.Array) -> pa.Array:
            lengths = [
                np.diff(np.frombuffer(bounds, "<u4").astype(np.int64))
                for bounds in positions.to_pylist()
            ]
            return pa.array(lengths, pa.list_(pa.int64()))

        doc_lengths = arrow_udf(compute_doc_lengths, "array<bigint>")("positions")
        return (
            self.postings.where(col("term") == _BOUNDARY_TERM)
            .select(
                "segment", col("doc_ids").alias("doc_id"), doc_lengths.alias("n_words")
            )
            .select(
                "segment",
                posexplode(arrays_zip("doc_id", "n_words")).alias("slot", "document"),
            )
            .select("segment", "slot", "document.*")
        )

    def find(
        self, phrases: DataFrame, slop: int = 0, phrases_per_task: int = 200_000
    ) -> DataFrame:
        """Return every match (segment, slot, doc_id, phrase_id, start, end) of the phrases (phrase_id, words).

        `words` must come from `tokenize_for_index`. `start` and `end` are word offsets within the document, with
        `end` exclusive. With `slop`, the words must appear in order with at most that many other words among
        them, and only spans that contain no shorter match are returned. An empty phrase matches nothing.
        """
        n_blocks = (
            compute_aggregates(phrases, n=F.count("*"))["n"] // phrases_per_task + 1
        )
        block = pmod(F.hash("phrase_id"), lit(n_blocks)).alias("block")
        phrases = phrases.select(col("phrase_id").cast("bigint"), "words", block)
        terms = phrases.select(
            "block", explode(array_append("words", _BOUNDARY_TERM)).alias("term")
        ).distinct()
        matched_postings = self.postings.join(broadcast_if_small(terms), "term")

        segment_terms = materialize(
            matched_postings.select("segment", "block", "term", "frequency")
        )
        term_totals = segment_terms.groupBy("term", "block").agg(
            F.sum("frequency").alias("total")
        )
        phrase_terms = phrases.select(
            "phrase_id", "block", explode("words").alias("term")
        )
        rarest_terms = (
            skew_join(phrase_terms, term_totals, ["term", "block"], "left")
            .groupBy("phrase_id")
            .agg(F.min(struct(zeroifnull("total"), "term"))["term"].alias("term"))
        )
        routed_phrases = phrases.join(rarest_terms, "phrase_id").join(
            segment_terms, ["term", "block"]
        )
        return (
            matched_postings.groupBy("segment", "block")
            .cogroup(
                routed_phrases.select("segment", "block", "phrase_id", "words").groupBy(
                    "segment", "block"
                )
            )
            .applyInArrow(
                lambda postings, queries: _search_segment(postings, queries, slop),
                _MATCHES_SCHEMA,
            )
        )
