"""Reports on cities, the geographic hierarchy and points of interest (POIs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    max_by,
    min_by,
    struct,
    try_divide,
)

from sunward.functions.measures import round_for_comparison
from sunward.functions.text import clean_label, clean_name
from sunward.operators import graph
from sunward.operators.bridges import find_collisions, count_items_reaching_targets
from sunward.operators.joins import skew_join
from sunward.operators.ranking import rank_descending
from sunward.sources.scratch import materialize
from sunward.vocabulary import MAJOR_CITY_POPULATION, US_GEO_ID


def compute_population_trends(
    populations: DataFrame,
    cities: DataFrame,
    population_threshold: float = MAJOR_CITY_POPULATION,
) -> DataFrame:
    """Return each city's first and latest population, its growth ratio and whether it is still a major city.

    If a date has multiple observations, the largest value is used.
    """
    first_and_latest = populations.groupBy("geo_id").agg(
        F.min("date").alias("first_date"),
        min_by("value", struct("date", -col("value"))).alias("first_population"),
        F.max("date").alias("latest_date"),
        max_by("value", struct("date", "value")).alias("latest_population"),
    )
    return first_and_latest.join(cities, "geo_id", "left_semi").withColumns(
        {
            "growth_ratio": try_divide("latest_population", "first_population"),
            "still_major": col("latest_population") > population_threshold,
        }
    )


def find_descendants(geo_relationships: DataFrame) -> DataFrame:
    """Return every ancestor-descendant pair in the hierarchy with its minimum depth. Cycles are allowed."""
    edges = geo_relationships.select("geo_id", "related_geo_id").toDF("src", "dst")
    return graph.find_reachable_pairs(edges).toDF(
        "ancestor_geo_id", "descendant_geo_id", "depth"
    )


def find_metro_areas(city_zips: DataFrame) -> DataFrame:
    """Return each city's metro area (a connected component of cities sharing ZIP codes) and the area's size."""
    city_zip_pairs = materialize(
        city_zips.select("city_geo_id", "zip_geo_id").distinct()
    )
    # Linking a ZIP code's cities to the one with the lowest ID gives the same components as linking every pair.
    min_city_per_zip = city_zip_pairs.groupBy("zip_geo_id").agg(
        F.min("city_geo_id").alias("dst")
    )
    edges = skew_join(city_zip_pairs, min_city_per_zip, "zip_geo_id").select(
        col("city_geo_id").alias("src"), "dst"
    )
    components = graph.connected_components(edges).withColumnRenamed(
        "node", "city_geo_id"
    )
    metro_id = coalesce("component", "city_geo_id")
    pairs_with_metro = skew_join(
        city_zip_pairs, components, "city_geo_id", "left"
    ).withColumn("metro_id", metro_id)
    metro_sizes = pairs_with_metro.groupBy("metro_id").agg(
        count_distinct("city_geo_id").alias("n_cities"),
        count_distinct("zip_geo_id").alias("n_zips"),
    )
    metro_cities = pairs_with_metro.select("city_geo_id", "metro_id").distinct()
    return skew_join(metro_cities, metro_sizes, "metro_id").select(
        "city_geo_id", "metro_id", "n_cities", "n_zips"
    )


def compute_attraction_density(
    poi: DataFrame,
    poi_addresses: DataFrame,
    addresses: DataFrame,
    cities: DataFrame,
    country: str = US_GEO_ID,
) -> DataFrame:
    """Compute distinct POIs per 100,000 residents by category and city, and rank cities within each category."""
    poi_counts = count_items_reaching_targets(
        poi.select("poi_id", clean_label(col("category_main"))),
        poi_addresses.select("poi_id", "address_id"),
        addresses.where(col("id_country") == country).select("address_id", "id_city"),
    ).toDF("category", "geo_id", "n_places")
    densities = poi_counts.join(
        cities.select("geo_id", "total_population").distinct(), "geo_id"
    ).select(
        "category",
        "geo_id",
        "n_places",
        (col("n_places") / col("total_population") * 100_000).alias("per_100k"),
    )
    return rank_descending(
        materialize(densities),
        ["category"],
        round_for_comparison("per_100k"),
        "city_rank",
    )


def find_duplicate_listings(poi: DataFrame, poi_addresses: DataFrame) -> DataFrame:
    """Find addresses where multiple POI IDs share the same name after normalizing case and whitespace."""
    normalized_names = poi.select("poi_id", clean_name(col("poi_name")))
    duplicates = find_collisions(
        normalized_names, poi_addresses.select("poi_id", "address_id")
    )
    return duplicates.toDF("address_id", "name_key", "n_listings", "first_poi_id")
