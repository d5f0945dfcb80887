"""Serialize shortlists to JSON and embed them in LLM prompts."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    desc_nulls_last,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from sunward.operators.ranking import top_per_group
from sunward.plans.shortlist import (
    SUMMARY_COLUMNS,
    WITH_ATTRACTIONS,
    Criteria,
    lowest_co2_first,
)

INSTRUCTION = (
    "The JSON array below lists possible destinations. Choose the best city among them for a summer "
    "family vacation and give your reasons. Describe the place briefly, say what to pack for its "
    "weather, and lay out a day-by-day plan for one week there."
)
SEPARATOR = "\n\n"


def _build_prompt_columns(options: Column, instruction: str) -> list[Column]:
    options_json = to_json(options, {"ignoreNullFields": "true"})
    return [
        options_json.alias("options"),
        concat(lit(instruction + SEPARATOR), options_json).alias("prompt"),
    ]


def parse_prompt_options(prompt: str) -> list[dict[str, Any]]:
    """Parse the destination options from a prompt built by this module."""
    return json.loads(prompt.rpartition(SEPARATOR)[2])


def build_shortlist_prompt(
    shortlist: DataFrame, instruction: str = INSTRUCTION
) -> DataFrame:
    """Return exactly one row (n_options, options, prompt) for a home airport's shortlist, even if it is empty.

    The whole shortlist is aggregated into a single value. Its size is bounded by the number of cities the
    airport serves, regardless of the number of flights.
    """
    aggregated = shortlist.agg(
        sort_array(collect_list(struct(*shortlist.columns))).alias("spots")
    )
    return aggregated.select(
        size("spots").cast("bigint").alias("n_options"),
        *_build_prompt_columns(col("spots"), instruction),
    )


def build_origin_prompts(
    origin_destinations: DataFrame,
    criteria: Criteria = WITH_ATTRACTIONS,
    k: int = 10,
    instruction: str = INSTRUCTION,
) -> DataFrame:
    """Build one prompt per origin with its top `k` destinations in rank order, or an empty list if none qualify."""
    # Rank non-qualifying destinations last instead of filtering them out, so every origin still gets a row.
    order_by = [desc_nulls_last("passes"), *lowest_co2_first()]
    ranked = top_per_group(
        origin_destinations.withColumn("passes", criteria.are_met()),
        ["departure_airport"],
        order_by,
        k,
    )
    option = when(
        col("passes"), struct("departure_airport", "position", *SUMMARY_COLUMNS)
    )
    return (
        ranked.groupBy("departure_airport")
        .agg(sort_array(collect_list(option)).alias("spots"))
        .select(
            "departure_airport",
            size("spots").alias("n_options"),
            array_join("spots.airport", ",").alias("airports"),
            *_build_prompt_columns(col("spots"), instruction),
        )
    )
