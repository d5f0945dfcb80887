"""Queries on weather forecasts and their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunward.plans import airports, weather
from sunward.plans.datasets import Datasets
from sunward.sources.raw import Sources


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast for each postal area and day."""
    return weather.get_latest_forecast(Sources(spark, data_dir)["forecast_day"])


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure temperature forecast revisions by lead time in days to assess reliability."""
    return weather.compute_forecast_revisions(Sources(spark, data_dir)["forecast_day"])


def best_vacation_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the driest warm week for each major city."""
    datasets = Datasets.open(spark, data_dir)
    return weather.find_best_weeks(
        datasets.sources["forecast_day"],
        datasets.major_us_cities,
        datasets.city_postal_codes,
    )


def flight_arrival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of rain at each flight's destination, using forecasts available as of departure."""
    datasets = Datasets.open(spark, data_dir)
    return weather.get_arrival_forecasts(
        datasets.sources["flight_status"],
        airports.match_cities_by_name(
            datasets.airport_lookup, datasets.major_us_cities
        ),
        datasets.city_postal_codes,
        datasets.sources["forecast_day"],
    )


def city_forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forecast completeness and freshness for each major city."""
    datasets = Datasets.open(spark, data_dir)
    return weather.coverage(
        datasets.sources["forecast_day"],
        datasets.major_us_cities,
        datasets.city_postal_codes,
    )
