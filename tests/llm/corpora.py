"""Synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ro mi tu na shi ko ya".split(),
    "zu": "zür ach ein ung sch lich berg öl".split(),
    "ру": "пра во ли ст ный ко за щи".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "found score key slot lot label document node digest spans ids start n_tokens words kept weight size block "
    "position place part number at query rank distance segment _range a.b"
).split()


def generate_text(seed: int, n_words: int, language: str = "ka") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "😀 é\u0301 İ ß 漢字\u00a0\u2003 ",
    "twin",
    "twin",
    "z" * 3000,
    generate_text(99, 60_000),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CLASHING_COLUMNS])


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text, ...) with extra columns to expose name collisions."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_clashing_columns(make_df(spark, schema, rows).coalesce(3))
