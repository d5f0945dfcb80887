"""DataFrame-based upserts for formats that do not support `MERGE INTO`."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from sunward.functions.logic import all_not_null
from sunward.operators.joins import skew_join
from sunward.operators.ranking import first_per_key
from sunward.sources.scratch import materialize_with_aggregates


class OnDuplicate(Enum):
    """How a merge handles duplicate keys in the source."""

    PICK = "pick"
    """Update an existing key from its top-ranked source row; insert all rows for a new key."""

    DEDUPE = "dedupe"
    """Deduplicate every source key to its top-ranked row, whether or not it exists in the target."""

    ERROR = "error"
    """Fail the merge if a target key matches multiple source rows."""


class MergeConflictError(ValueError):
    """Raised when a strict merge finds conflicts; `conflicts` holds the result of `find_merge_conflicts`."""

    def __init__(self, conflicts: DataFrame, num_keys: int):
        super().__init__(f"{num_keys} stored keys match more than one source row.")
        self.conflicts = conflicts


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
    on_duplicate: OnDuplicate = OnDuplicate.PICK,
) -> DataFrame:
    """Return the result of upserting `source` into `target`. The source must include all target columns.

    A matched target row is overwritten, nulls included, by the first matching source row according
    to `order_by`. Unmatched source rows are inserted, and no key is deleted.
    Keys that contain a null never match. The source is scanned multiple times.

    The target is always the probe side of a join, so it is not shuffled when the source is small.
    """
    keys = list(keys)
    if on_duplicate is OnDuplicate.ERROR:
        conflicts, stats = materialize_with_aggregates(
            find_merge_conflicts(target, source, keys), keys=count("*")
        )
        if stats["keys"]:
            raise MergeConflictError(conflicts, stats["keys"])

    value_cols = [name for name in target.columns if name not in keys]
    has_key = all_not_null(*keys)
    deduplicated = first_per_key(
        source.where(has_key), keys, [*order_by, *target.columns]
    )
    source_keys = source.select(*keys).distinct()
    if on_duplicate is OnDuplicate.DEDUPE:
        return replace_rows_by_key(
            target, source_keys, deduplicated.union(source.where(~has_key))
        )

    new_values = col("_new")
    updated = (
        skew_join(
            target,
            deduplicated.select(*keys, struct(*value_cols).alias("_new")),
            keys,
            "left",
        )
        .withColumns(
            {
                name: when(new_values.isNotNull(), new_values[name]).otherwise(
                    col(name)
                )
                for name in value_cols
            }
        )
        .select(*target.columns)
    )
    matched_keys = target.select(*keys).distinct().join(source_keys, keys, "left_semi")
    inserted = skew_join(source, matched_keys, keys, "left_anti")
    return updated.union(inserted.select(*target.columns))


def find_merge_conflicts(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target keys that match multiple source rows.

    `n_target_rows` and `n_source_rows` are row counts per key. `n_source_versions` counts distinct source
    rows over the target's columns, which distinguishes exact duplicates from conflicting values.
    """
    duplicate_keys = (
        source.groupBy(*target.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("n_source_rows"),
            count("*").alias("n_source_versions"),
        )
        .where(col("n_source_rows") > 1)
    )
    return (
        target.groupBy(*keys)
        .agg(count("*").alias("n_target_rows"))
        .join(duplicate_keys, list(keys))
    )


def replace_rows_by_key(
    target: DataFrame, keys_df: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Return the target with all rows whose key is in `keys_df` removed and `replacements` appended."""
    unchanged = skew_join(target, keys_df, keys_df.columns, "left_anti")
    return unchanged.select(*target.columns).union(replacements.select(*target.columns))
