"""Normalization and parsing of names, labels and numeric strings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

_DECIMAL_NUMBER = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double. Return null for anything else, such as `NaN` or `1d`."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def clean_label(text: Column) -> Column:
    """Trim and lowercase a label. Return null if the result is empty."""
    return when(trim(text) != "", lower(trim(text)))


def clean_name(text: Column) -> Column:
    """Apply `clean_label` and collapse repeated spaces."""
    return regexp_replace(clean_label(text), " {2,}", " ")


def words(text: Column) -> Column:
    """Tokenize `text` into distinct lowercase words."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}']+"), 0)
    )


def fold_name(text: Column) -> Column:
    """Strip accents from a name, then lowercase and trim it.

    Spark has no Unicode normalization, so that step runs in a pandas UDF; deduplicate the names first.
    """

    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    return trim(lower(regexp_replace(decompose(text), r"\p{M}", "")))
