"""Streaming jobs that keep routes, destinations and city weather up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sunward.functions.parts import NUM_BUCKETS, bucket
from sunward.operators.joins import skew_join
from sunward.operators.merge import replace_rows_by_key
from sunward.operators.ranking import last_per_key
from sunward.plans import silver
from sunward.plans.destinations import (
    filter_complete_routes,
    origin_spots,
    route_figures,
)
from sunward.plans.weather import get_latest_forecast
from sunward.sources.scratch import ScratchDirectory
from sunward.sources.tables import PartitionedTable, VersionedTable
from sunward.streaming.job import StreamJob, create_foreach_batch_job
from sunward.vocabulary import ROUTE_KEYS, US_FORECAST_COUNTRY, WEATHER_MEASURES

SNAPSHOT_SCHEMA = """
    departure_airport string, arrival_airport string, arrival_city string,
    co2_emissions_kg_per_person double, punctual_pct double, snapshot_date date"""


def route_snapshots(snapshots: DataFrame, folder: str) -> StreamJob:
    """Upsert a stream of daily route snapshots, keeping the latest snapshot for each route.

    `snapshot_date` takes precedence over arrival order, so a late-arriving snapshot cannot overwrite a newer one.
    """
    routes_table = VersionedTable(
        snapshots.sparkSession, f"{folder}/routes", SNAPSHOT_SCHEMA
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        combined_df = (
            routes_table.read()
            .withColumn("is_new", lit(False))
            .unionByName(batch_df.withColumn("is_new", lit(True)))
        )
        routes_table.replace(
            last_per_key(combined_df, ROUTE_KEYS, ["snapshot_date", "is_new"]), label
        )

    return create_foreach_batch_job(snapshots, folder, upsert_batch, routes_table.read)


def vacation_spots(
    emissions: DataFrame, flight_status: DataFrame, destinations: DataFrame, folder: str
) -> StreamJob:
    """Incrementally update each origin's destinations from the emissions and flight status streams.

    The streaming state is a few sums per route, and each micro-batch upserts the affected routes. The static
    `destinations` are read in every micro-batch, so pass a materialized copy of `airport_destinations`.
    """
    routes_df = filter_complete_routes(route_figures(emissions, flight_status))
    spots_table = VersionedTable(
        emissions.sparkSession,
        f"{folder}/spots",
        origin_spots(routes_df, destinations).schema,
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        updates = origin_spots(batch_df, destinations)
        spots_table.replace(
            replace_rows_by_key(
                spots_table.read(),
                updates.select("departure_airport", "airport"),
                updates,
            ),
            label,
        )

    return create_foreach_batch_job(routes_df, folder, upsert_batch, spots_table.read)


def city_weather(
    forecast_day: DataFrame,
    cities: DataFrame,
    postal_codes: DataFrame,
    folder: str,
    buckets: int = NUM_BUCKETS,
) -> StreamJob:
    """Incrementally update city weather from the latest forecast issued for each postal code and day.

    The forecast and city weather tables each have `buckets` partitions. A micro-batch recomputes only the cities
    whose postal codes it contains, and accesses only the partitions for those cities and their postal codes. The
    static `cities` and `postal_codes` are read in every micro-batch, so pass materialized copies.
    """
    spark = forecast_day.sparkSession
    schema = cities.withColumns(
        {name: lit(None).cast("double") for name in WEATHER_MEASURES}
    ).schema
    forecast_table = PartitionedTable(
        spark, f"{folder}/latest", forecast_day.schema, bucket("postal_code", buckets)
    )
    weather_table = PartitionedTable(
        spark, f"{folder}/weather", schema, bucket("geo_id", buckets)
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        forecast_table.update(
            batch_df,
            lambda target: get_latest_forecast(target.unionByName(batch_df)),
            label,
        )
        batch_zips = batch_df.select("postal_code").distinct()
        affected_cities = (
            skew_join(postal_codes, batch_zips, "postal_code", "left_semi")
            .select("geo_id")
            .distinct()
        )
        with ScratchDirectory(spark, "zips") as scratch:
            city_zips = scratch.store(
                skew_join(postal_codes, affected_cities, "geo_id", "left_semi")
            )
            forecast_df = silver.weather_forecast(
                forecast_table.read(forecast_table.parts_of(city_zips))
            )
            updates = silver.city_weather(cities, city_zips, forecast_df)
            affected_keys = city_zips.select("geo_id").distinct()
            weather_table.update(
                city_zips,
                lambda target: replace_rows_by_key(target, affected_keys, updates),
                label,
            )

    return create_foreach_batch_job(
        forecast_day.where(col("country") == US_FORECAST_COUNTRY),
        folder,
        upsert_batch,
        weather_table.read,
    )
