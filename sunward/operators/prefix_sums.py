"""Distributed prefix sums that do not require a whole key or table to fit in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    spark_partition_id,
    struct,
    zeroifnull,
)

from sunward.session import get_shuffle_partitions
from sunward.sources.scratch import materialize


def totals_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add exclusive prefix sums per key. `amounts` maps output column names to integer expressions.

    Rows that tie on `order` are accumulated one at a time. Rows are range-partitioned by (keys, order) and
    materialized, so retries see the same partitions. Only a partition's first key can continue from an earlier
    partition, so broadcasting one row of offsets per partition is enough.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned = rows.repartitionByRange(num_partitions, *keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    join_key = struct("_range", *keys).alias("_stretch")
    materialized = materialize(partitioned)

    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_struct = struct(
        *[F.sum(name).over(preceding_partitions).alias(name) for name in amounts]
    )
    offsets = (
        materialized.groupBy("_range", *keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            join_key,
            offset_struct.alias("_carried"),
            count("*").over(preceding_partitions).alias("_n_ranges"),
        )
        .where(col("_n_ranges") > 0)
    )
    preceding_rows = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = [
        (zeroifnull(name) + zeroifnull(f"_carried.{name}")).alias(name)
        for name in amounts
    ]
    return (
        materialized.repartitionById(num_partitions, "_range")
        .select(
            "*",
            join_key,
            *[
                F.sum(amount).over(preceding_rows).alias(name)
                for name, amount in amounts.items()
            ],
        )
        .join(broadcast(offsets), "_stretch", "left")
        .select(*rows.columns, *prefix_sums)
    )


def exclusive_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Apply `totals_before` to a single amount. An amount of 1 gives zero-based row numbers per key."""
    return totals_before(rows, keys, order, {output_col: amount})
