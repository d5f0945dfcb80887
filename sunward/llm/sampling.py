"""Size-limited stratified sampling for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from sunward.llm.texts import sanitize_text


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and text bytes to collect for training, split evenly across labels."""

    documents: int = 3000
    text_bytes: int = 16 << 20
    seed: int = 0


def hash_to_unit_interval(id_column: str, seed: int = 0) -> Column:
    """Hash an ID to a deterministic pseudorandom value in [0, 1), so that task retries get the same result."""
    return pmod(xxhash64(id_column, lit(seed)), lit(1 << 52)) / (1 << 52)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit
) -> pa.Table:
    """Return a deterministic stratified sample of full texts with columns (text, label, population).

    `labels` has columns (doc_id, label), and `population` is its total row count for each label. Texts are
    deduplicated per label. Null labels, labels with no matching document, and any text that exceeds its
    label's byte quota on its own are excluded.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = labels.groupBy("label").agg(count("*").alias("population"))
    populations = label_counts.limit(limit.documents + 1).toArrow()
    if len(populations) > limit.documents:
        raise ValueError(
            f"A sample of {limit.documents} documents cannot hold every label."
        )
    n_labels = max(len(populations), 1)
    row_quota = limit.documents // n_labels
    byte_quota = limit.text_bytes // n_labels

    rank_window = Window.partitionBy("label").orderBy("lot")
    sampled_labels = (
        labels.join(
            broadcast(
                labels.sparkSession.createDataFrame(populations, label_counts.schema)
            ),
            "label",
        )
        .withColumn("lot", hash_to_unit_interval("doc_id", limit.seed))
        # Prefilter each label to about twice its quota to keep the window partitions small.
        .where(col("lot") * col("population") < 2 * row_quota + 16)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= row_quota)
    )
    text_bytes = octet_length("text")
    cumulative_window = Window.partitionBy("label").orderBy("lot", "text")
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(sanitize_text("text").alias("text"), "label", "population")
        .agg(F.min("lot").alias("lot"))
        .where(text_bytes <= byte_quota)
        .withColumn(
            "fits",
            (F.sum(text_bytes).over(cumulative_window) <= byte_quota)
            & (row_number().over(cumulative_window) <= row_quota),
        )
        .where("fits")
        .toArrow()
        .sort_by([("label", "ascending"), ("lot", "ascending"), ("text", "ascending")])
        .select(["text", "label", "population"])
    )
