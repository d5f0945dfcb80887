"""Model training and inference on the raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunward.models import categories, climate, emissions, punctuality
from sunward.plans.datasets import Datasets
from sunward.queries.defaults import TRAINING_CUTOFF
from sunward.sources.raw import Sources


def punctuality_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the on-time probability of each flight from `cutoff` onward, training on earlier flights."""
    return punctuality.predict_held_out_flights(
        Sources(spark, data_dir)["flight_status"], cutoff
    )


def emissions_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict CO2 tonnes to impute missing values and validate estimates received from `cutoff` onward."""
    return emissions.predict_held_out_estimates(
        Sources(spark, data_dir)["emissions"], cutoff
    )


def similar_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each major city's five nearest neighbors by weather similarity."""
    return climate.similar_cities(
        Datasets.open(spark, data_dir).weather_joined_with_major_cities
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group US postal codes into six climate clusters."""
    return climate.climate_clusters(Datasets.open(spark, data_dir).weather_forecast)


def poi_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each POI's category from its name and return it alongside the assigned category."""
    return categories.predict_categories(Sources(spark, data_dir)["poi"])
