"""Range joins that match rows with the same key within a time window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from sunward.functions.time import epoch_seconds
from sunward.operators.joins import skew_join
from sunward.session import get_shuffle_partitions
from sunward.sources.scratch import compute_aggregates


def lookback_join(
    events: DataFrame,
    history: DataFrame,
    key: str | Sequence[str],
    time_col: str,
    lookback: timedelta,
    tile_rows: int = 512,
) -> DataFrame:
    """Join each event to the `history` rows with the same key in the preceding `lookback` window, bounds inclusive.

    The inputs must share only the `key` and `time_col` columns; the result keeps the event's timestamp. Rows per
    key are counted eagerly, so pass materialized inputs. If every key fits in one tile of `tile_rows` rows, each
    side is shuffled only once, by key. Otherwise the keys are split into tiles first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    left = events
    right = history.withColumnRenamed(time_col, "_time")
    join_keys = keys
    key_counts = (
        events.select(*keys).union(history.select(*keys)).groupBy(*keys).count()
    )
    if compute_aggregates(key_counts, crowded=count_if(col("count") > tile_rows))[
        "crowded"
    ]:
        left, right = _assign_tiles(left, right, keys, time_col, lookback, tile_rows)
        join_keys = [*keys, "_stretch", "_row", "_column"]
    num_partitions = get_shuffle_partitions(events.sparkSession)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .where(col("_time").between(col(time_col) - lit(lookback), col(time_col)))
        .select(*events.columns, *history.drop(*keys, time_col).columns)
    )


def _assign_tiles(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides with each row replicated to its tiles. The timestamp in `history` must be named `_time`.

    Rows are matched by key and time bucket, and buckets whose time ranges cannot overlap are pruned. A skewed
    bucket is salted into tiles of about `tile_rows` rows per side that run in different tasks, because its input
    is too small in bytes for adaptive query execution (AQE) to split.
    """

    def get_time_bucket(column: str) -> Column:
        return floor(epoch_seconds(col(column)) / (int(lookback.total_seconds()) + 1))

    bucket_keys = [*keys, "_stretch"]
    bucketed_events = events.withColumn(
        "_stretch",
        explode(array(get_time_bucket(time_col), get_time_bucket(time_col) - 1)),
    )
    bucketed_history = history.withColumn("_stretch", get_time_bucket("_time"))

    def compute_bucket_stats(df: DataFrame, column: str, output_col: str) -> DataFrame:
        num_salts = ceil(count("*") / tile_rows).alias("shares")
        time_bounds = [F.min(column).alias("first"), F.max(column).alias("last")]
        return df.groupBy(*bucket_keys).agg(
            struct(num_salts, *time_bounds).alias(output_col)
        )

    def compute_salt(df: DataFrame, stats_col: str) -> Column:
        return pmod(xxhash64(*df.columns), col(f"{stats_col}.shares"))

    def explode_salts(stats_col: str) -> Column:
        return explode(sequence(lit(0), col(f"{stats_col}.shares") - 1))

    overlapping_buckets = (
        compute_bucket_stats(bucketed_events, time_col, "_ours")
        .join(compute_bucket_stats(bucketed_history, "_time", "_theirs"), bucket_keys)
        .where(col("_theirs.first") <= col("_ours.last"))
        .where(col("_theirs.last") >= col("_ours.first") - lit(lookback))
    )
    left = skew_join(bucketed_events, overlapping_buckets, bucket_keys)
    right = skew_join(bucketed_history, overlapping_buckets, bucket_keys)
    left = left.withColumns(
        {
            "_row": compute_salt(bucketed_events, "_ours"),
            "_column": explode_salts("_theirs"),
        }
    )
    right = right.withColumns(
        {
            "_row": explode_salts("_ours"),
            "_column": compute_salt(bucketed_history, "_theirs"),
        }
    )
    return left, right
