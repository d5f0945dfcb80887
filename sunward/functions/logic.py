"""Null-aware predicates."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this predicate is pushed down to Parquet."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def holds(condition: Column) -> Column:
    """Return `condition` with null treated as false."""
    return coalesce(condition, lit(False))
