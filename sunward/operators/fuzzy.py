"""Fuzzy string joins based on edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
    xxhash64,
)

from sunward.operators.joins import broadcast_if_small


def join_within_one_edit(
    query_df: DataFrame, query_col: str, reference_df: DataFrame, reference_col: str
) -> DataFrame:
    """Join rows whose strings are within Levenshtein distance 1, adding the distance as `edits`.

    Each side must have one row per string. Matching strings become equal after deleting at most one
    character from each, so these deletion variants serve as a highly selective join key.
    """
    candidates = _deletion_variant_hashes(reference_df, reference_col).join(
        broadcast_if_small(_deletion_variant_hashes(query_df, query_col)), "_form"
    )
    edit_distance = levenshtein(query_col, reference_col, 1)
    return (
        candidates.withColumn("edits", edit_distance)
        .where(col("edits") >= 0)
        .drop("_form")
        .distinct()
    )


def _deletion_variant_hashes(df: DataFrame, column: str) -> DataFrame:
    """Explode each row into the distinct hashes of its string and all single-character deletion variants."""
    text = col(column)
    variant_hashes = transform(
        sequence(lit(0), length(text)),
        lambda prefix_len: xxhash64(
            concat(left(text, prefix_len), substr(text, prefix_len + 2))
        ),
    )
    return df.withColumn("_form", explode(array_distinct(variant_hashes)))
