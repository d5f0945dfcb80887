"""Similarity search and clustering of locations by their four weather averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, xxhash64

from sunward.operators.kmeans import assign_cluster, fit_centroids
from sunward.operators.neighbours import find_nearest_neighbours
from sunward.session import get_shuffle_partitions
from sunward.sources.scratch import materialize_with_aggregates
from sunward.vocabulary import WEATHER_MEASURES

# A standard deviation below this is floating-point noise from summation order, not real variation.
_MIN_STDDEV = 1e-9


def _standardize_weather(weather: DataFrame, key: str) -> DataFrame:
    """Drop incomplete rows, deduplicate by `key`, and add the measures' z-scores as a `vector` column."""
    deduplicated = weather.select(key, *WEATHER_MEASURES).dropna().dropDuplicates([key])
    materialized, stats = materialize_with_aggregates(
        deduplicated.repartition(
            get_shuffle_partitions(weather.sparkSession), xxhash64(key)
        ),
        **{f"mean_{name}": avg(name) for name in WEATHER_MEASURES},
        **{f"spread_{name}": stddev_pop(name) for name in WEATHER_MEASURES},
    )
    z_scores = []
    for name in WEATHER_MEASURES:
        mean = stats[f"mean_{name}"]
        stddev = stats[f"spread_{name}"] or 0
        z_scores.append(
            (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        )
    return materialized.withColumn("vector", array(*z_scores))


def similar_cities(city_weather: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` nearest neighbours by standardized weather for each city that has all four averages."""
    cities = _standardize_weather(city_weather, "geo_id")
    points = cities.select(col("geo_id").alias("id"), "vector")
    return find_nearest_neighbours(points, k).toDF(
        "geo_id", "similar_geo_id", "distance"
    )


def climate_clusters(
    postal_weather: DataFrame, k: int = 6, attempts: int = 4
) -> DataFrame:
    """Assign a k-means `cluster` to each postal code with all four averages, using the best of `attempts` runs."""
    areas = _standardize_weather(postal_weather, "postal_code")
    centroids = fit_centroids(
        areas.select(col("postal_code").alias("id"), "vector"), k, attempts
    )
    return areas.withColumn("cluster", assign_cluster(centroids)).drop("vector")
