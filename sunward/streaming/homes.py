"""Streaming job over the home documents uploaded by travelers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunward.functions.parts import NUM_BUCKETS, bucket
from sunward.operators.joins import skew_join
from sunward.operators.merge import replace_rows_by_key
from sunward.plans.travelers import (
    build_home_history,
    is_valid_home_document,
    filter_valid_uploads,
)
from sunward.sources.documents import parse_home_documents
from sunward.sources.schemas import SCHEMAS
from sunward.sources.tables import AppendTable, PartitionedTable
from sunward.streaming.job import StreamJob, create_foreach_batch_job


def open_quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    """Open the table of documents rejected by the job in `folder`, with their raw content and `status`."""
    return AppendTable(
        spark, f"{folder}/quarantine", f"{SCHEMAS['home_documents']}, status string"
    )


def home_history(
    home_documents: DataFrame, folder: str, buckets: int = NUM_BUCKETS
) -> StreamJob:
    """Maintain the history of each traveler's home airport.

    A late upload can split or extend an earlier period, so every valid upload is logged and each batch
    recomputes the periods of the affected travelers. Uploads and periods are bucketed by traveler into
    `buckets` partitions, and each batch reads and rewrites only the affected partitions.
    """
    spark = home_documents.sparkSession
    parsed_df = parse_home_documents(home_documents)
    quarantine = open_quarantine_table(spark, folder)
    partition_expr = bucket("recipient", buckets)
    uploads = PartitionedTable(
        spark,
        f"{folder}/uploads",
        filter_valid_uploads(parsed_df).schema,
        partition_expr,
    )
    history = PartitionedTable(
        spark,
        f"{folder}/history",
        build_home_history(uploads.read(parts=())).schema,
        partition_expr,
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        quarantine.append(batch_df.where(~is_valid_home_document()), batch_label)
        new_uploads = filter_valid_uploads(batch_df)
        partitions = uploads.parts_of(new_uploads)
        travelers = new_uploads.select("recipient").distinct()
        uploads.replace(
            uploads.read(partitions).union(new_uploads), batch_label, partitions
        )
        periods = build_home_history(
            skew_join(uploads.read(partitions), travelers, "recipient", "left_semi")
        )
        history.replace(
            replace_rows_by_key(history.read(partitions), travelers, periods),
            batch_label,
            partitions,
        )

    return create_foreach_batch_job(parsed_df, folder, process_batch, history.read)
