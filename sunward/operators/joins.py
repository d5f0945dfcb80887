"""Join helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from sunward.sources.scratch import materialize_with_aggregates

BROADCAST_BYTES = 64 << 20
_HASH_TABLE_BYTES_PER_ROW = 128
_NUM_SALT_BUCKETS = 16
_REPEATS_PER_STEP = 1024


def _measure(side: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a join side and return it with its hash table size in bytes, estimated from its JSON size."""
    row_bytes = octet_length(to_json(struct(*side.columns))) + _HASH_TABLE_BYTES_PER_ROW
    materialized, stats = materialize_with_aggregates(side, bytes=F.sum(row_bytes))
    return materialized, stats["bytes"] or 0


def broadcast_if_small(side: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a join side and mark it for broadcast if its estimated size is at most `max_bytes`.

    A larger side falls back to a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    materialized, size_bytes = _measure(side)
    return broadcast(materialized) if size_bytes <= max_bytes else materialized


def expanding_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: str,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Run a high-fan-out inner join, distributing the work by the left side's `spread_by` column.

    AQE sizes partitions by their input and would give such a join too few tasks. A small right side is
    broadcast; otherwise the left side is salted and the right side is replicated to every salt bucket.
    """
    num_partitions = left.sparkSession.sparkContext.defaultParallelism
    right, size_bytes = _measure(right)
    if size_bytes <= max_bytes:
        return left.repartition(num_partitions, spread_by).join(broadcast(right), key)
    salted = left.withColumn("_salt", pmod(F.hash(spread_by), lit(_NUM_SALT_BUCKETS)))
    replicated = right.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return (
        salted.repartition(num_partitions, key, "_salt")
        .join(replicated.hint("merge"), [key, "_salt"])
        .drop("_salt")
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns in a way that lets AQE split hot keys on the left side.

    AQE handles skew only if both sides come directly from a shuffle, which is not the case for a right side just
    aggregated by the join key. A small side is still broadcast, and key filters are still pushed down to both scans.
    """
    return left.join(
        _clear_output_partitioning(right),
        [keys] if isinstance(keys, str) else list(keys),
        how,
    )


def _clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner. Coalescing to a larger partition count moves no data."""
    return rows.coalesce(1 << 30)


def look_up(rows: DataFrame, key: Column, lookup: DataFrame, name: str) -> DataFrame:
    """Add column `name` with the value for `key` from a (key, value) table with unique keys, or null if unmatched."""
    entries = lookup.toDF("_lookup_key", name)
    return rows.join(entries, key == col("_lookup_key"), "left").drop("_lookup_key")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `skew_join`, but with null-safe equality, so null keys match as they do in `groupBy`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(
        _clear_output_partitioning(right).withColumnsRenamed(right_aliases),
        condition,
        how,
    ).drop(*right_aliases.values())


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row by its `count` column, which must be positive, exploding in chunks to bound array size."""
    chunk_start = explode(sequence(lit(1), col(count), lit(_REPEATS_PER_STEP)))
    copy_index = explode(
        sequence("_start", least(col(count), col("_start") + (_REPEATS_PER_STEP - 1)))
    )
    return (
        rows.withColumn("_start", chunk_start)
        .withColumn("_copy", copy_index)
        .drop(count, "_start", "_copy")
    )
