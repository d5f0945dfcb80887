"""Traveler home airports and destination recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sunward.operators.joins import broadcast_if_small
from sunward.operators.ranking import last_per_key
from sunward.operators.sequences import runs
from sunward.vocabulary import CO2_COLUMN


def is_valid_home_document() -> Column:
    """Check that a parsed home document specifies both a traveler and an airport."""
    return (col("status") == "ok") & col("recipient").isNotNull()


def filter_valid_uploads(parsed_documents: DataFrame) -> DataFrame:
    return parsed_documents.where(is_valid_home_document()).select(
        "file_id", "recipient", "uploaded_at", "airport"
    )


def get_current_homes(uploads: DataFrame) -> DataFrame:
    """Return (recipient, home_airport) from each traveler's latest upload in the output of `filter_valid_uploads`."""
    latest_uploads = last_per_key(uploads, ["recipient"], ["uploaded_at", "file_id"])
    return latest_uploads.select("recipient", col("airport").alias("home_airport"))


def build_home_history(uploads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each traveler's home airport. The current row has a null `valid_to`."""
    return runs(uploads, ["recipient"], "uploaded_at", "file_id", "airport").select(
        "first.file_id",
        "recipient",
        "airport",
        col("first.uploaded_at").alias("valid_from"),
        col("next.uploaded_at").alias("valid_to"),
    )


def build_recommendations(homes: DataFrame, top_destinations: DataFrame) -> DataFrame:
    """Join each traveler to the top destinations for their home airport."""
    destinations = top_destinations.select(
        "departure_airport", "position", "airport", "city", CO2_COLUMN
    )
    recommendations = homes.join(
        broadcast_if_small(destinations),
        col("home_airport") == col("departure_airport"),
    )
    return recommendations.select(
        "recipient", "position", "home_airport", "airport", "city", CO2_COLUMN
    )
