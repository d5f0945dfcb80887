"""Registry of streaming jobs, which read from an inbox with one subdirectory of incoming Parquet files per feed."""

from __future__ import annotations

from sunward.plans.datasets import Datasets
from sunward.sources.raw import Sources, read_feed_stream
from sunward.sources.schemas import SCHEMAS
from sunward.sources.scratch import materialize
from sunward.streaming import destinations, flights, homes
from sunward.streaming.job import StreamJob

FEED_SCHEMAS = SCHEMAS | {"route_snapshots": destinations.SNAPSHOT_SCHEMA}

# Job name -> (builder, feeds, static datasets). Inputs are listed in the builder's parameter order.
STREAMS = {
    "route_snapshots": (destinations.route_snapshots, ["route_snapshots"], []),
    "vacation_spots": (
        destinations.vacation_spots,
        ["emissions", "flight_status"],
        ["airport_destinations"],
    ),
    "city_weather": (
        destinations.city_weather,
        ["forecast_day"],
        ["major_us_cities", "city_postal_codes"],
    ),
    "corrected_punctuality": (flights.corrected_punctuality, ["flight_status"], []),
    "daily_emissions": (flights.daily_emissions, ["emissions"], []),
    "delay_alerts": (flights.delay_alerts, ["flight_status"], []),
    "late_messages": (flights.route_late_messages, ["flight_status"], []),
    "arrival_matches": (flights.match_arrivals, ["flight_status", "emissions"], []),
    "home_history": (homes.home_history, ["home_documents"], []),
}


def open_stream(name: str, sources: Sources, inbox: str, folder: str) -> StreamJob:
    """Build the named job with its state in `folder`, materializing its static datasets from `sources` once."""
    build_job, feeds, static_names = STREAMS[name]
    datasets = Datasets(sources)
    return build_job(
        *[
            read_feed_stream(sources.spark, f"{inbox}/{feed}", FEED_SCHEMAS[feed])
            for feed in feeds
        ],
        *[materialize(getattr(datasets, dataset)) for dataset in static_names],
        folder=folder,
    )
