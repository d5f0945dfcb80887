"""Predict a POI's category from the words in its name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from sunward.functions.logic import all_not_null
from sunward.functions.text import clean_label, words
from sunward.operators.joins import broadcast_if_small, skew_join
from sunward.sources.scratch import materialize

# Pseudocount added to each word's total, so that rare words carry less weight.
_SMOOTHING_COUNT = 2
# Votes are integer multiples of this unit, so that summation order cannot affect ties.
_VOTE_UNIT = 1e-12


def predict_categories(poi: DataFrame) -> DataFrame:
    """Return each named POI's cleaned `category` and a `predicted_category` inferred from the other POIs.

    Each word in a name votes for the categories of the other POIs containing it, weighted by the square of
    each category's share, so discriminative words outweigh generic ones. A POI is excluded from the counts
    for its own prediction, so the result also serves as a leave-one-out evaluation. The prediction is
    null only if no other POI has a category.
    """
    places = materialize(
        poi.where(all_not_null("poi_id", "poi_name"))
        .groupBy("poi_id")
        .agg(
            words(F.min("poi_name")).alias("words"),
            F.min(clean_label(col("category_main"))).alias("category"),
        )
    )
    poi_words = places.select("poi_id", "category", explode("words").alias("word"))
    counts = (
        poi_words.where(all_not_null("category"))
        .groupBy("word", col("category").alias("candidate"))
        .count()
    )
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("bearers"))

    others_in_category = col("count") - col("candidate").eqNullSafe(
        col("category")
    ).cast("int")
    others_with_word = col("bearers") - col("category").isNotNull().cast("int")
    vote = ceil(
        F.pow(others_in_category / (others_with_word + _SMOOTHING_COUNT), 2)
        / _VOTE_UNIT
    )
    top_categories = (
        poi_words.join(
            broadcast_if_small(skew_join(counts, word_totals, "word")), "word"
        )
        .where(others_in_category > 0)
        .groupBy("poi_id", "candidate")
        .agg(F.sum(vote).alias("votes"))
        .groupBy("poi_id")
        .agg(max_by("candidate", struct("votes", "candidate")).alias("elected"))
    )
    predicted = coalesce("elected", _leave_one_out_mode(places)).alias(
        "predicted_category"
    )
    return places.join(top_categories, "poi_id", "left").select(
        "poi_id", "category", predicted
    )


def _leave_one_out_mode(places: DataFrame) -> Column:
    """Return the most frequent category excluding the current row, which is always one of the overall top two."""
    counts = places.where(all_not_null("category")).groupBy("category").count()
    top_two = counts.orderBy(desc("count"), desc("category")).take(2)
    if not top_two:
        return lit(None).cast("string")
    adjusted_counts = [
        struct(
            (count - col("category").eqNullSafe(name).cast("bigint")).alias("count"),
            lit(name).alias("name"),
        )
        for name, count in top_two
    ]
    best = array_max(array(*adjusted_counts))
    return when(best["count"] > 0, best["name"])
