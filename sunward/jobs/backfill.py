"""Backfill daily point-in-time snapshots of every origin's destinations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    struct,
    try_divide,
    unix_date,
)

from sunward.functions.logic import all_not_null
from sunward.functions.measures import co2_kg_per_seat, is_punctual
from sunward.plans import destinations, silver
from sunward.plans.datasets import Datasets
from sunward.plans.flights import normalize_status_columns
from sunward.sources.schemas import AVAILABLE_AT_COLUMNS
from sunward.sources.tables import PartitionedTable
from sunward.vocabulary import (
    ATTRACTION_CATEGORIES,
    CO2_COLUMN,
    ROUTE_KEYS,
    ROUTE_MEASURES,
    WEATHER_MEASURES,
)

_SNAPSHOT_DATE_COLUMN = "snapshot_date"
_EPOCH = date(1970, 1, 1)


def open_history_table(
    spark: SparkSession, path: str, name: str | None = None
) -> PartitionedTable:
    """Open a snapshot table partitioned by date."""
    columns = [
        f"{_SNAPSHOT_DATE_COLUMN} date, departure_airport string, airport string, city string, geo_id string"
    ]
    columns += [f"{column} double" for column in (*ROUTE_MEASURES, *WEATHER_MEASURES)]
    columns += [f"{column} bigint" for column in ATTRACTION_CATEGORIES]
    return PartitionedTable(
        spark, path, ", ".join(columns), unix_date(_SNAPSHOT_DATE_COLUMN), name
    )


def _cumulative_means(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    dates: Sequence[date],
) -> DataFrame:
    """Compute cumulative means per key as of each of `dates`, starting from the key's first `known` date.

    Rows are aggregated by key and day in one pass. Running totals are forward-filled until the key's next day of data.
    """
    window = Window.partitionBy(*keys).orderBy("known")
    totals = [
        struct(F.sum(col).alias("sum"), count(col).alias("n")).alias(col)
        for col in measures.values()
    ]
    effective_date = greatest("known", lit(dates[0])).alias("known")
    daily_totals = (
        df.where(F.col("known") <= dates[-1])
        .groupBy(*keys, effective_date)
        .agg(*totals)
    )

    def running_mean(col: str) -> Column:
        return try_divide(
            F.sum(f"{col}.sum").over(window), F.sum(f"{col}.n").over(window)
        )

    def is_effective_on(day: Column) -> Column:
        return (day >= F.col("known")) & (
            isnull("superseded") | (day < F.col("superseded"))
        )

    mean_cols = [running_mean(col).alias(name) for name, col in measures.items()]
    means_df = daily_totals.select(
        *keys, "known", lead("known").over(window).alias("superseded"), *mean_cols
    )
    return means_df.select(
        *keys,
        explode(F.filter(lit(list(dates)), is_effective_on)).alias(
            _SNAPSHOT_DATE_COLUMN
        ),
        *measures,
    )


def backfill(
    history: PartitionedTable,
    data: Datasets,
    start: date = date.min,
    end: date = date.max,
) -> None:
    """Atomically overwrite the snapshots from `start` (inclusive) to `end` (exclusive). Other dates are unchanged.

    A snapshot is built for every date on which any feed delivered a row. Feeds are aggregated once for the whole
    range rather than once per date.
    """
    feeds = {
        name: data.sources[name].withColumn("known", F.col(time_col).cast("date"))
        for name, time_col in AVAILABLE_AT_COLUMNS.items()
    }
    available_dates = (
        reduce(DataFrame.union, [feed.select("known") for feed in feeds.values()])
        .dropna()
        .distinct()
    )
    dates = sorted(day for (day,) in available_dates.collect() if start <= day < end)
    partitions = range((start - _EPOCH).days, (end - _EPOCH).days)
    if not dates:
        history.replace(history.read(parts=()), parts=partitions)
        return

    estimates = feeds["emissions"].select(
        *ROUTE_KEYS, "known", co2_kg_per_seat().alias(CO2_COLUMN)
    )
    punctual_pct = (100 * is_punctual().cast("double")).alias("punctual_pct")
    arrivals = normalize_status_columns(feeds["flight_status"]).select(
        *ROUTE_KEYS, "known", punctual_pct
    )
    flights = estimates.unionByName(arrivals, allowMissingColumns=True).where(
        all_not_null(*ROUTE_KEYS)
    )
    routes = destinations.filter_complete_routes(
        _cumulative_means(
            flights, ROUTE_KEYS, {name: name for name in ROUTE_MEASURES}, dates
        )
    )

    forecasts = feeds["forecast_day"].where(
        F.col("country") == data.scope.forecast_country
    )
    postal_weather = _cumulative_means(
        forecasts, ["postal_code"], WEATHER_MEASURES, dates
    )
    weather = silver.city_weather(
        data.major_us_cities,
        data.city_postal_codes,
        postal_weather,
        by=[_SNAPSHOT_DATE_COLUMN],
    )
    cities = destinations.destination_cities(
        weather, data.attraction_counts, by=[_SNAPSHOT_DATE_COLUMN]
    )
    airports = destinations.airport_destinations(data.airport_lookup, cities)
    history.replace(
        destinations.origin_spots(routes, airports, by=[_SNAPSHOT_DATE_COLUMN]),
        parts=partitions,
    )
