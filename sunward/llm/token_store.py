"""Storage for tokenized documents, compressed with Huffman coding.

A store is a directory with two Parquet tables:

- `blocks` has one row (doc_id, start, n_tokens, checkpoints, bits) per document, sorted by `doc_id` within
  and across its part files. `start` is the document's offset in the global token stream. Each row is an
  independent block, and its checkpoints let a reader start decoding mid-block.
- `code` has one row with the code length of every token id and the checkpoint interval. It is written last,
  so a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from sunward.llm import arrays
from sunward.llm.huffman import HuffmanCode, code_lengths
from sunward.llm.texts import map_texts
from sunward.llm.tokenizer import encoder_for
from sunward.operators.prefix_sums import exclusive_prefix_sum
from sunward.session import ship_package, get_shuffle_partitions
from sunward.sources.scratch import ScratchDirectory, materialize

_IDS_PER_CHUNK = 1 << 19
_DECODED_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _tokenize_to_bytes(tokenizer: str, end_id: int, id_dtype: np.dtype) -> Column:
    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder_for(tokenizer).encode(texts)
        terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        return arrays.binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    return map_texts("text", encode, "binary", portion_bytes=4 << 20)


def _count_ids(tokenized: DataFrame, n_ids: int, id_dtype: np.dtype) -> np.ndarray:
    """Count the occurrences of each token id across all documents. Each task emits at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            ids = arrays.get_bytes_and_offsets(batch["ids"])[0].view(id_dtype)
            for start in range(0, len(ids), _IDS_PER_CHUNK):
                counts += np.bincount(
                    ids[start : start + _IDS_PER_CHUNK], minlength=n_ids
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _plan_files(tokenized: DataFrame, tokens_per_file: int) -> pa.Table:
    """Return the first `doc_id` and `start` of each output file, in order. A `doc_id` never spans files."""
    sizes = tokenized.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"))
    with_offsets = exclusive_prefix_sum(sizes, [], ["doc_id"], col("n_tokens"), "start")
    by_file = with_offsets.groupBy(expr(f"start div {tokens_per_file}"))
    file_starts = by_file.agg(
        min_by("doc_id", "start").alias("doc_id"), F.min("start").alias("start")
    )
    return file_starts.select("doc_id", "start").toArrow().sort_by("start")


def _compress_documents(
    tokenized: DataFrame, code: HuffmanCode, id_dtype: np.dtype, file_bounds: np.ndarray
) -> DataFrame:
    """Huffman-encode the documents map-side, so that only compressed blocks are shuffled."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_slices(
                batch["n_tokens"].to_numpy(), _IDS_PER_CHUNK
            ):
                rows = batch[chunk]
                sizes = rows["n_tokens"].to_numpy()
                ids = arrays.get_bytes_and_offsets(rows["ids"])[0].view(id_dtype)
                data, offsets, checkpoints = code.encode(
                    ids, arrays.lengths_to_offsets(sizes)
                )
                file_idx = np.searchsorted(
                    file_bounds, rows["doc_id"].fill_null(0).to_numpy(), side="right"
                )
                yield pa.record_batch(
                    {
                        "file": np.where(rows["doc_id"].is_null(), 0, file_idx).astype(
                            np.int32
                        ),
                        "doc_id": rows["doc_id"],
                        "n_tokens": sizes,
                        "checkpoints": arrays.list_array(
                            checkpoints,
                            arrays.lengths_to_offsets(code.n_checkpoints(sizes)),
                        ),
                        "bits": arrays.binary_array(data, offsets),
                    }
                )

    schema = "file int, doc_id bigint, n_tokens bigint, checkpoints array<bigint>, bits binary"
    return tokenized.mapInArrow(encode, schema)


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    max_code_bits: int = 20,
    checkpoint_interval: int = 128,
    max_tokens_per_file: int = 1 << 28,
) -> TokenStore:
    """Tokenize each text in full, append `end_id`, and write a new store with a single shared Huffman code.

    `tokenizer` is a definition from `read_tokenizer`. A null or empty text encodes to just `end_id`. Null
    `doc_id`s sort first; rows with a duplicate `doc_id` are all written, ordered by content. Empty input produces
    an empty store. A file may exceed `max_tokens_per_file` by up to the length of its last document.
    """
    spark = documents.sparkSession
    n_ids = max(encoder_for(tokenizer).n_ids, end_id + 1)
    id_dtype = np.min_scalar_type(n_ids - 1).newbyteorder("<")
    with ScratchDirectory(spark, "token-ids") as scratch:
        ids = documents.select(
            col("doc_id").cast("bigint"),
            _tokenize_to_bytes(tokenizer, end_id, id_dtype).alias("ids"),
        )
        n_tokens = (octet_length("ids") / id_dtype.itemsize).cast("bigint")
        tokenized = scratch.store(
            ids.withColumn("n_tokens", n_tokens), compression="zstd"
        )

        counts = _count_ids(tokenized, n_ids, id_dtype)
        code = HuffmanCode(code_lengths(counts, max_code_bits), checkpoint_interval)
        files = _plan_files(
            tokenized,
            min(
                max_tokens_per_file,
                int(counts.sum()) // get_shuffle_partitions(spark) + 1,
            ),
        )
        file_offsets = pa.table(
            {
                "file": np.arange(len(files), dtype=np.int32),
                "file_start": files["start"],
            }
        )

        file_window = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "bits")
        offset_in_file = F.sum("n_tokens").over(
            file_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("n_tokens")
        (
            _compress_documents(
                tokenized, code, id_dtype, files["doc_id"][1:].to_numpy()
            )
            .join(broadcast(spark.createDataFrame(file_offsets)), "file")
            .repartitionById(max(len(files), 1), "file")
            .select(
                "doc_id",
                (col("file_start") + offset_in_file).alias("start"),
                "n_tokens",
                "checkpoints",
                "bits",
            )
            .write.parquet(f"{path}/blocks")
        )
    header = pa.table(
        {"lengths": [code.lengths.tobytes()], "interval": [code.interval]}
    )
    spark.createDataFrame(header).write.parquet(f"{path}/code")
    return TokenStore.open(spark, path)


def reading_order(documents: DataFrame) -> DataFrame:
    """Return (doc_id, position) rows with each document's zero-based position in part-file order.

    A store is sorted by `doc_id`. This table records a different order, such as that of a data mix, in which a
    trainer can fetch the blocks. Duplicate ids get their earliest position.
    """
    source_position = struct(
        length(input_file_name()).alias("name_length"),
        input_file_name().alias("name"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    with_positions = materialize(
        documents.select("doc_id", source_position.alias("place"))
    )
    numbered = exclusive_prefix_sum(with_positions, [], ["place"], lit(1), "number")
    return numbered.groupBy("doc_id").agg(F.min("number").alias("position"))


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store."""

    code: HuffmanCode
    blocks: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        header = spark.read.parquet(f"{path}/code").first()
        code = HuffmanCode(
            np.frombuffer(header["lengths"], np.uint8), header["interval"]
        )
        return cls(code, spark.read.parquet(f"{path}/blocks"))

    def read(self, start: int = 0, stop: int = 1 << 62) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) rows, with ids packed as little-endian unsigned 32-bit integers.

        Reads all documents by default. Given a range of the global token stream, only the overlapping blocks
        are read, each is decoded from the nearest checkpoint, and the rows are trimmed to the range.
        """
        code = self.code

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                padded_sizes = (
                    code.n_checkpoints(batch["n_tokens"].to_numpy()) * code.interval
                )
                for chunk in arrays.chunk_slices(padded_sizes, _IDS_PER_CHUNK):
                    yield _decode_range(code, batch[chunk], start, stop)

        ship_package(self.blocks.sparkSession)
        overlaps = (
            (col("start") < stop)
            & (col("start") + col("n_tokens") > start)
            & lit(start < stop)
        )
        return self.blocks.where(overlaps).mapInArrow(decode, _DECODED_SCHEMA)


def _decode_range(
    code: HuffmanCode, blocks: pa.RecordBatch, start: int, stop: int
) -> pa.RecordBatch:
    block_starts = blocks["start"].to_numpy()
    low = np.maximum(start - block_starts, 0)
    high = np.minimum(stop - block_starts, blocks["n_tokens"].to_numpy())
    n_runs = code.n_checkpoints(high) - low // code.interval
    block_idx = arrays.segment_ids(n_runs)
    checkpoint_idx = arrays.concat_ranges(low // code.interval, n_runs)

    data, offsets = arrays.get_bytes_and_offsets(blocks["bits"])
    checkpoints = blocks["checkpoints"]
    first_checkpoint = arrays.lengths_to_offsets(
        pc.list_value_length(checkpoints).to_numpy()
    )
    bit_offsets = (
        8 * offsets[block_idx]
        + checkpoints.flatten().to_numpy()[first_checkpoint[block_idx] + checkpoint_idx]
    )
    ids = code.decode(
        data,
        bit_offsets,
        np.minimum(high[block_idx] - checkpoint_idx * code.interval, code.interval),
    )

    n_skipped = low % code.interval
    ids = np.delete(
        ids,
        arrays.concat_ranges(
            arrays.lengths_to_offsets(high - low + n_skipped)[:-1], n_skipped
        ),
    )
    packed = arrays.binary_array(
        ids.astype("<u4", copy=False), arrays.lengths_to_offsets(high - low)
    )
    return pa.record_batch(
        {
            "doc_id": blocks["doc_id"],
            "start": block_starts + low,
            "n_tokens": high - low,
            "ids": packed,
        }
    )
