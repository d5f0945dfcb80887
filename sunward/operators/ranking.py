"""Row selection and ranking within groups, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    col,
    collect_list,
    count,
    exists,
    flatten,
    floor,
    get,
    inline,
    lit,
    log1p,
    pmod,
    row_number,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sunward.functions.logic import all_not_null
from sunward.operators.joins import join_null_safe

# Values are bucketed on a log scale, with each bucket about 0.1% wider than the previous one.
_BUCKETS_PER_LOG_UNIT = 1024
_PARETO_SALT_BUCKETS = 16


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted ascending by `order_by`, with nulls first.

    This uses an aggregate, so each task partially aggregates its rows before the shuffle. The remaining
    columns break ties, which makes the result deterministic.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    last_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreak_cols)).alias("_row")
    )
    return last_rows.select(*keys, "_row.*").select(*df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `position` column.

    For `k` up to 1000, Spark applies the limit in every task before the shuffle (`WindowGroupLimit`).
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, allowing mixed sort directions. The limit is pushed down as in `top_per_group`."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", position)
        .where(col("_position") == 1)
        .drop("_position")
    )


def compute_rank_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the `n_below`, `n_equal` and `n_above` row counts for each distinct non-null number in a group.

    Values are sorted only within narrow buckets. Each group has a bounded number of buckets, whose counts
    give the bucket offsets. Rows are shuffled by value, so values that depend on summation order must be
    materialized first; otherwise a retried task could send them to a different partition.
    """
    bucket = signum(value_col) * floor(log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.where(all_not_null(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n_equal"))
        .withColumn("_band", bucket.cast("bigint"))
    )
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("n_equal").alias("_size"))
        .withColumn(
            "_start", F.sum("_size").over(group_window.orderBy("_band")) - col("_size")
        )
        .withColumn("_total", F.sum("_size").over(group_window))
    )
    cumulative_count = col("_start") + F.sum("n_equal").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return join_null_safe(value_counts, bucket_offsets, [*keys, "_band"]).select(
        *keys,
        value_col,
        (cumulative_count - col("n_equal")).alias("n_below"),
        "n_equal",
        (col("_total") - cumulative_count).alias("n_above"),
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of each group that has non-null values, averaging the middle two for an even count."""
    is_middle_value = F.abs(col("n_below") - col("n_above")) <= col("n_equal")
    return (
        compute_rank_counts(df, keys, value_col)
        .where(is_middle_value)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add each row's rank in its group: 1 plus the number of rows with a larger `value`."""
    with_value = df.withColumn("_value", value)
    ranks = compute_rank_counts(with_value, keys, "_value").select(
        *keys, "_value", (col("n_above") + 1).alias(output_col)
    )
    return join_null_safe(with_value, ranks, [*keys, "_value"], "left").drop("_value")


def pareto_front(
    df: DataFrame, keys: Sequence[str], costs: Sequence[Column], spread_by: str
) -> DataFrame:
    """Return the non-dominated rows of each group.

    A row dominates another if it is no worse in any cost and better in at least one. Costs must not be null.
    Each group is salted by the `spread_by` column, and only the salt buckets' partial fronts are merged.
    A bucket is held in memory, so group size must be bounded (for example, an airport's destinations are
    bounded by the number of airports).
    """
    cost_names = [f"cost_{index}" for index in range(len(costs))]

    def dominates(other: Column, point: Column) -> Column:
        no_worse = [other["costs"][name] <= point["costs"][name] for name in cost_names]
        return reduce(and_, no_worse) & (other["costs"] != point["costs"])

    def update_front(front: Column, point: Column) -> Column:
        is_dominated = exists(front, lambda other: dominates(other, point))
        return when(is_dominated, front).otherwise(array_append(front, point))

    def compute_front(points: Column) -> Column:
        # Build an empty array with the same type that `update_front` returns.
        empty_front = F.slice(array_append(points, get(points, 0)), 1, 0)
        # When sorted by cost, a point can be dominated only by one that is already on the front.
        return aggregate(sort_array(points), empty_front, update_front)

    point = struct(
        struct(*[cost.alias(name) for cost, name in zip(costs, cost_names)]).alias(
            "costs"
        ),
        struct(*df.columns).alias("row"),
    )
    salt = pmod(xxhash64(spread_by), lit(_PARETO_SALT_BUCKETS))
    partial_fronts = df.groupBy(*keys, salt).agg(
        compute_front(collect_list(point)).alias("front")
    )
    fronts = partial_fronts.groupBy(*keys).agg(
        compute_front(flatten(collect_list("front"))).alias("front")
    )
    return fronts.select(inline(col("front")["row"]))
