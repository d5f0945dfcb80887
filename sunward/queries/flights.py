"""Queries on flights, carriers and the route network."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sunward.plans import connections, flights, network, trips
from sunward.plans.datasets import Datasets
from sunward.queries.defaults import FIRST_DEPARTURE
from sunward.sources.raw import Sources
from sunward.sources.scratch import new_scratch_path
from sunward.sources.tables import AppendTable


def flight_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the status and emissions feeds, reporting which contain each flight and whether its routes match."""
    sources = Sources(spark, data_dir)
    return flights.reconcile_feeds(sources["flight_status"], sources["emissions"])


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics by carrier and departure airport, with carrier subtotals and a grand total."""
    return flights.build_carrier_scorecard(Sources(spark, data_dir)["flight_status"])


def rolling_route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day punctuality per route to detect declining performance."""
    return flights.compute_rolling_punctuality(
        Sources(spark, data_dir)["flight_status"]
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles for typical and tail arrival delays at each airport."""
    return flights.estimate_delay_quantiles(Sources(spark, data_dir)["flight_status"])


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct flights per departure airport from persisted daily sketches."""
    daily_sketches_df = flights.build_daily_flight_sketches(
        Sources(spark, data_dir)["flight_status"]
    )
    sketch_table = AppendTable(
        spark, new_scratch_path(spark, "flight-sketches"), daily_sketches_df.schema
    )
    sketch_table.append(daily_sketches_df)
    return flights.estimate_weekly_distinct_flights(sketch_table.read())


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 1 in 2,000 status messages."""
    return flights.find_busiest_routes(Sources(spark, data_dir)["flight_status"])


def one_stop_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-CO2 one-stop connection for airport pairs with no direct flight."""
    return network.find_one_stop_connections(Datasets.open(spark, data_dir).routes)


def fewest_legs_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs from the home airport to each airport."""
    datasets = Datasets.open(spark, data_dir)
    return network.find_fewest_legs(
        datasets.routes, datasets.home, datasets.airport_lookup
    )


def lowest_co2_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-CO2 itinerary from the home airport to each airport, with any number of stops."""
    datasets = Datasets.open(spark, data_dir)
    return network.find_lowest_co2_itineraries(datasets.routes, datasets.home)


def earliest_arrival_from_home(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FIRST_DEPARTURE,
    min_connection: timedelta = connections.MIN_CONNECTION,
) -> DataFrame:
    """Find the earliest arrival and its itinerary for each airport reachable from home on scheduled flights."""
    datasets = Datasets.open(spark, data_dir)
    return connections.earliest_arrivals(
        datasets.sources["flight_status"], datasets.home, start, min_connection
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections missed due to delays or cancellations, per origin and transfer airport."""
    return connections.count_connection_outcomes(
        Sources(spark, data_dir)["flight_status"]
    )


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank centrality in the flight network."""
    return network.compute_airport_pagerank(Sources(spark, data_dir)["flight_status"])


def return_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each outbound flight to a return flight after a stay of five to seven days."""
    return trips.find_return_flights(Sources(spark, data_dir)["flight_status"])


def greenest_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the carrier with the lowest CO2 per seat on each route."""
    return trips.find_lowest_co2_carriers(Sources(spark, data_dir)["emissions"])


def punctuality_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence intervals that show whether each route's shortlist punctuality check is conclusive."""
    return trips.compute_punctuality_intervals(
        Sources(spark, data_dir)["flight_status"]
    )
