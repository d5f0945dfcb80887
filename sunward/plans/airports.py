"""Match airports to cities and attractions by name and location."""

from __future__ import annotations

import json
from collections.abc import Mapping
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, upper, when

from sunward.functions.geo import is_valid_position
from sunward.functions.logic import all_not_null
from sunward.functions.measures import round_for_comparison
from sunward.functions.text import fold_name
from sunward.operators.batch_function import make_batch_udf
from sunward.operators.bridges import count_items_reaching_targets
from sunward.operators.fuzzy import join_within_one_edit
from sunward.operators.joins import skew_join
from sunward.operators.spatial import join_within_distance
from sunward.sources.documents import AIRPORT_FIELDS
from sunward.sources.scratch import materialize
from sunward.vocabulary import ATTRACTION_CATEGORIES, CITY_LEVEL, US_NAME


def match_cities_by_name(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Inner join airports to cities by name, adding the match count `n_cities` and the largest city's `geo_id`."""
    largest_city_id = min_by("geo_id", struct(-col("total_population"), "geo_id"))
    cities_by_name = cities.groupBy(col("geo_name").alias("city")).agg(
        count("*").alias("n_cities"), largest_city_id.alias("geo_id")
    )
    return airports.join(cities_by_name, "city")


def find_ambiguous_matches(matches: DataFrame, flight_status: DataFrame) -> DataFrame:
    """Return `match_cities_by_name` rows with multiple cities or a non-US airport, with arrival status row counts."""
    arrival_counts = flight_status.groupBy(
        upper("arrival_iata_airport_code").alias("iata")
    ).agg(count("*").alias("n_status_rows"))
    return (
        matches.where((col("n_cities") > 1) | ~col("country").eqNullSafe(US_NAME))
        .join(arrival_counts, "iata", "left")
        .select(
            "iata",
            "city",
            "country",
            "n_cities",
            col("geo_id").alias("largest_geo_id"),
            "n_status_rows",
        )
        .fillna({"n_status_rows": 0})
    )


def suggest_city_name_corrections(
    airport_lookup: DataFrame, geo_index: DataFrame
) -> DataFrame:
    """Suggest the closest city name for each unmatched airport, within edit distance 1 after normalization."""
    city_names = (
        geo_index.where(col("level") == CITY_LEVEL)
        .where(all_not_null("geo_id", "geo_name"))
        .groupBy("geo_name")
        .agg(F.min("geo_id").alias("geo_id"))
    )
    unmatched_airports = materialize(
        airport_lookup.where(all_not_null("city"))
        .join(city_names, col("city") == col("geo_name"), "left_anti")
        .withColumn("listed", fold_name(col("city")))
    )
    normalized_cities = (
        city_names.withColumn("known", fold_name(col("geo_name")))
        .groupBy("known")
        .agg(F.min(struct("geo_id", "geo_name")).alias("place"))
    )
    suggestions = (
        join_within_one_edit(
            unmatched_airports.select("listed").distinct(),
            "listed",
            normalized_cities,
            "known",
        )
        .groupBy("listed")
        .agg(F.min(struct("edits", "place")).alias("best"))
    )
    return unmatched_airports.join(suggestions, "listed", "left").select(
        "iata", "city", "best.place.*", "best.edits"
    )


def _filter_valid_coordinates(airports: DataFrame) -> DataFrame:
    return airports.where(is_valid_position(col("latitude"), col("longitude"))).select(
        "iata", "latitude", "longitude"
    )


def find_nearest_addresses(
    airports: DataFrame, addresses: DataFrame, radius_km: float = 25
) -> DataFrame:
    """Return the nearest address within `radius_km`, and its city, for each airport with valid coordinates."""
    valid_airports = _filter_valid_coordinates(airports)
    city_addresses = addresses.where(all_not_null("address_id", "id_city"))
    nearest_addresses = (
        join_within_distance(city_addresses, valid_airports, radius_km)
        .groupBy("iata")
        .agg(
            F.min(
                struct(
                    round_for_comparison("distance_km"),
                    "address_id",
                    "id_city",
                    "distance_km",
                )
            ).alias("best")
        )
    )
    return valid_airports.join(nearest_addresses, "iata", "left").select(
        "iata", "best.address_id", "best.id_city", "best.distance_km"
    )


def count_nearby_attractions(
    airports: DataFrame,
    poi: DataFrame,
    poi_addresses: DataFrame,
    addresses: DataFrame,
    radius_km: float = 40,
    categories: Mapping[str, str] = ATTRACTION_CATEGORIES,
) -> DataFrame:
    """Count distinct attractions per category within `radius_km` of each airport with valid coordinates."""
    valid_airports = _filter_valid_coordinates(airports)
    attractions = poi.where(col("category_main").isin(*categories.values())).select(
        "poi_id", "category_main"
    )
    address_links = skew_join(
        poi_addresses, attractions.select("poi_id").distinct(), "poi_id", "left_semi"
    )
    attraction_addresses = skew_join(
        addresses,
        address_links.select("address_id").distinct(),
        "address_id",
        "left_semi",
    )
    nearby_addresses = join_within_distance(
        attraction_addresses, valid_airports, radius_km
    ).select("address_id", "iata")
    counts = count_items_reaching_targets(
        attractions, address_links.select("poi_id", "address_id"), nearby_addresses
    ).withColumnRenamed("target", "iata")
    category_totals = [
        F.sum(when(col("label") == label, col("n_items")).otherwise(0)).alias(name)
        for name, label in categories.items()
    ]
    return (
        valid_airports.join(counts, "iata", "left")
        .groupBy("iata")
        .agg(*category_totals)
    )


def with_city_from_file(
    df: DataFrame, code_col: str, output_col: str, airport_list_path: str
) -> DataFrame:
    """Add the city for `code_col` as `output_col`, using a Python UDF that reads the airport list file.

    A join with the parsed airport list gives the same result and is faster. Use this pattern
    for mappings that can only be computed in Python.
    """
    city_udf = make_batch_udf(
        df.sparkSession,
        _map_codes_to_cities,
        "string",
        airport_list_path,
        load=_read_city_lookup,
    )
    return df.withColumn(output_col, city_udf(code_col))


def _read_city_lookup(path: str) -> pd.Series:
    records = pd.DataFrame(
        filter(None, json.loads(Path(path).read_bytes())), dtype=object
    )
    columns = ["iata", "city"]
    airports = records.reindex(
        columns=[AIRPORT_FIELDS[name] for name in columns]
    ).set_axis(columns, axis=1)
    return (
        airports.dropna(subset="iata")
        .drop_duplicates("iata", keep="last")
        .set_index("iata")["city"]
    )


def _map_codes_to_cities(codes: pd.Series, cities: pd.Series) -> pd.Series:
    return codes.str.upper().map(cities).astype(object)
