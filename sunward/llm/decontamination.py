"""Detect benchmark contamination in training documents using a positional index of their text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from sunward.llm.phrase_index import PhraseIndex, tokenize_for_index
from sunward.llm.texts import exclude_doc_ids
from sunward.operators.joins import skew_join
from sunward.sources.scratch import ScratchDirectory, materialize

_ROW_KEY = ["segment", "slot"]


def benchmark_windows(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct n-grams (phrase_id, words) of (item_id, text) rows, and a (phrase_id, item_id) mapping."""
    n_words = size("words")
    starts = sequence(lit(1), greatest(n_words - (window_words - 1), lit(1)))
    ngrams = array_distinct(
        transform(starts, lambda start: F.slice("words", start, window_words))
    )
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), tokenize_for_index("text").alias("words")
    ).where(n_words > 0)
    item_ngrams = items.select("item_id", explode(ngrams).alias("words"))
    phrases = materialize(
        item_ngrams.select("words")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    return phrases, item_ngrams.join(phrases, "words").select("phrase_id", "item_id")


def measure_index_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_pct: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, spans, contaminated) for every document row in a stored index.

    Each benchmark item is split into n-grams of `window_words` words; shorter items are used whole. A word is a hit
    if it falls within an n-gram match, which may contain up to `slop` inserted words. `spans` holds the merged
    (start, end) ranges of hits, and `item_ids` the sorted string ids of the items with a matching n-gram. A
    document is contaminated if it has hits and they cover at least `threshold_pct` percent of its words.

    Null text in either table has no words. Duplicate documents are scored independently. Items with the same id
    count as one, and a null item id is treated as the empty string. An empty benchmark produces no hits.
    """
    phrases, phrase_items = benchmark_windows(benchmark, window_words)
    matches = materialize(index.find(phrases, slop).drop("doc_id"))

    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        matches.withColumn(
            "opens", coalesce(col("start") > previous_max_end, lit(True))
        )
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy(*_ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_ROW_KEY)
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
    item_matches = skew_join(
        matches.select(*_ROW_KEY, "phrase_id").distinct(), phrase_items, "phrase_id"
    )
    items = item_matches.groupBy(*_ROW_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    n_hit = zeroifnull("n_hit")
    return (
        index.documents()
        .join(hits, _ROW_KEY, "left")
        .join(items, _ROW_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("spans", array()).alias("spans"),
            ((n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_pct: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Run `measure_index_contamination` on a temporary index. To check several benchmarks, reuse a stored index."""
    with ScratchDirectory(documents.sparkSession, "phrase-index") as scratch:
        index = PhraseIndex.build(documents, f"{scratch.path}/postings")
        return materialize(
            measure_index_contamination(
                index, benchmark, window_words, threshold_pct, slop
            )
        )


def keep_uncontaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_pct: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Filter out the documents that `measure_contamination` flags, preserving the input columns.

    The search is the same, but only the flagged ids are materialized, so Spark prunes the joins that look up the
    matching items. Rows that share an id, including null, are all dropped if any of them is contaminated. Null text
    never matches, and empty input produces empty output.
    """
    with ScratchDirectory(documents.sparkSession, "phrase-index") as scratch:
        index = PhraseIndex.build(documents, f"{scratch.path}/postings")
        contamination = measure_index_contamination(
            index, benchmark, window_words, threshold_pct, slop
        )
        return exclude_doc_ids(documents, contamination.where("contaminated"))
