"""Flight network analysis: connections, reachability and hubs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    least,
    struct,
    upper,
)

from sunward.functions.measures import round_for_comparison
from sunward.operators import graph
from sunward.operators.joins import expanding_join, look_up
from sunward.operators.pagerank import pagerank
from sunward.sources.scratch import materialize
from sunward.vocabulary import ROUTE_KEYS, ROUTE_MEASURES, STATUS_ROUTE_RENAMES


def _is_valid_edge() -> Column:
    return (col("src") != col("dst")) & (col("src") != "") & (col("dst") != "")


def legs(routes: DataFrame) -> DataFrame:
    """Convert valid routes with positive CO2 to graph edges (src, dst, cost, punctual_pct), using CO2 as the cost."""
    edges = routes.select(*ROUTE_KEYS, *ROUTE_MEASURES).toDF(
        "src", "dst", "cost", "punctual_pct"
    )
    return edges.where(_is_valid_edge() & (col("cost") > 0))


def find_one_stop_connections(routes: DataFrame) -> DataFrame:
    """Find the lowest-CO2 one-stop connection for each airport pair without a direct leg."""
    direct_legs = materialize(legs(routes))
    inbound = direct_legs.toDF("src", "via", "first_cost", "first_punctual")
    outbound = direct_legs.toDF("via", "dst", "second_cost", "second_punctual")
    total_co2 = col("first_cost") + col("second_cost")
    connection = struct(
        round_for_comparison(total_co2),
        col("via").alias("via_airport"),
        total_co2.alias("total_co2_kg"),
        least("first_punctual", "second_punctual").alias("worst_punctual_pct"),
    )
    return (
        expanding_join(inbound, outbound, "via", spread_by="src")
        .where(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(count("*").alias("n_connections"), F.min(connection).alias("best"))
        .join(direct_legs, ["src", "dst"], "left_anti")
        .withColumnsRenamed(dict(zip(("src", "dst"), ROUTE_KEYS)))
        .select(
            *ROUTE_KEYS,
            "best.via_airport",
            "n_connections",
            "best.total_co2_kg",
            "best.worst_punctual_pct",
        )
    )


def find_fewest_legs(
    routes: DataFrame, home: DataFrame, airport_lookup: DataFrame
) -> DataFrame:
    """Return each airport reachable from home with its minimum leg count and number of shortest itineraries."""
    reachable_airports = graph.fewest_hops(legs(routes), home).toDF(
        "airport", "n_legs", "n_itineraries"
    )
    airports_with_city = look_up(
        reachable_airports, upper("airport"), airport_lookup, "city"
    )
    return airports_with_city.select("airport", "city", "n_legs", "n_itineraries")


def find_lowest_co2_itineraries(routes: DataFrame, home: DataFrame) -> DataFrame:
    """Find the itinerary with the lowest CO2 per seat from home to each reachable airport."""
    return graph.cheapest_paths(legs(routes), home).select(
        col("node").alias("airport"),
        col("total").alias("total_co2_kg"),
        array_join("path", ">").alias("itinerary"),
    )


def compute_airport_pagerank(flight_status: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by their number of distinct flights."""
    flights = flight_status.select(*STATUS_ROUTE_RENAMES, "flight_id").toDF(
        "src", "dst", "flight_id"
    )
    edges = (
        flights.where(_is_valid_edge() & col("flight_id").isNotNull())
        .groupBy("src", "dst")
        .agg(count_distinct("flight_id").alias("weight"))
    )
    return pagerank(edges).withColumnRenamed("node", "airport")
