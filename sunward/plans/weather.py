"""Weather reports that distinguish forecasts by issue time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    upper,
)

from sunward.functions.logic import all_not_null
from sunward.functions.measures import round_for_comparison
from sunward.operators.joins import broadcast_if_small, skew_join
from sunward.operators.ranking import last_per_key
from sunward.operators.sequences import as_of_join
from sunward.plans.flights import newest_messages
from sunward.plans.shortlist import Criteria
from sunward.sources.scratch import materialize
from sunward.vocabulary import US_FORECAST_COUNTRY, WEATHER_MEASURES

_TEMPERATURE_COLUMN = "avg_temperature_air_f"
_PRECIPITATION_COLUMN = "precipitation_probability_pct"
_DAYS_PER_WEEK = 7


def get_latest_forecast(forecast_day: DataFrame) -> DataFrame:
    """Return the latest forecast per country, postal code and date, breaking ties by the largest measure values."""
    order_by = ["issued_at", *WEATHER_MEASURES.values()]
    location_keys = ["country", "postal_code"]
    forecasts = forecast_day.where(all_not_null(*location_keys)).select(
        *location_keys, "valid_date", *order_by
    )
    # The aggregation sorts by its key, which is fastest with the highest-cardinality column first.
    return last_per_key(forecasts, ["postal_code", "valid_date", "country"], order_by)


def _get_values_per_issue(forecast_day: DataFrame, measure_name: str) -> DataFrame:
    """Return a measure's maximum non-null `value` per US postal code, date and issue time."""
    measure = WEATHER_MEASURES[measure_name]
    return (
        forecast_day.where(col("country") == US_FORECAST_COUNTRY)
        .where(all_not_null("postal_code", measure))
        .groupBy("postal_code", "valid_date", "issued_at")
        .agg(F.max(measure).alias("value"))
    )


def compute_forecast_revisions(
    forecast_day: DataFrame, threshold_f: float = Criteria.min_temperature_f
) -> DataFrame:
    """Summarize temperature changes and `threshold_f` crossings between consecutive forecasts, by lead time in days."""
    issue_window = Window.partitionBy("postal_code", "valid_date").orderBy("issued_at")
    original = col("value")
    revised = col("revised")
    return (
        _get_values_per_issue(forecast_day, _TEMPERATURE_COLUMN)
        .withColumn("revised", lead(original).over(issue_window))
        .where(revised.isNotNull())
        .groupBy(
            datediff("valid_date", col("issued_at").cast("date")).alias("lead_days")
        )
        .agg(
            count("*").alias("n_pairs"),
            avg(F.abs(revised - original)).alias("mean_abs_change_f"),
            F.max(F.abs(revised - original)).alias("max_abs_change_f"),
            count_if((original >= threshold_f) != (revised >= threshold_f)).alias(
                "n_crossings"
            ),
        )
    )


def find_best_weeks(
    forecast_day: DataFrame,
    cities: DataFrame,
    postal_codes: DataFrame,
    min_temperature_f: float = Criteria.min_temperature_f,
) -> DataFrame:
    """Find the driest seven-day window averaging at least `min_temperature_f` in each city's latest forecast."""
    latest_forecast = get_latest_forecast(forecast_day).where(
        col("country") == US_FORECAST_COUNTRY
    )
    daily_means = (
        skew_join(postal_codes, cities, "geo_id", "left_semi")
        .join(latest_forecast, "postal_code")
        .groupBy("geo_id", col("valid_date").alias("start_date"))
        .agg(
            *[
                avg(WEATHER_MEASURES[name]).alias(name)
                for name in (_TEMPERATURE_COLUMN, _PRECIPITATION_COLUMN)
            ]
        )
        .dropna()
    )
    week_window = (
        Window.partitionBy("geo_id")
        .orderBy("day_number")
        .rangeBetween(0, _DAYS_PER_WEEK - 1)
    )
    rolling_means = daily_means.withColumn(
        "day_number", unix_date("start_date")
    ).withColumns(
        {
            "n_days": count("*").over(week_window),
            **{
                name: avg(name).over(week_window)
                for name in (_TEMPERATURE_COLUMN, _PRECIPITATION_COLUMN)
            },
        }
    )
    driest_week = F.min(
        struct(
            round_for_comparison(_PRECIPITATION_COLUMN),
            "start_date",
            _TEMPERATURE_COLUMN,
            _PRECIPITATION_COLUMN,
        )
    )
    return (
        rolling_means.where(
            (col("n_days") == _DAYS_PER_WEEK)
            & (round_for_comparison(_TEMPERATURE_COLUMN) >= min_temperature_f)
        )
        .groupBy("geo_id")
        .agg(driest_week.alias("best"), count("*").alias("n_warm_weeks"))
        .select(
            "geo_id",
            "best.start_date",
            f"best.{_TEMPERATURE_COLUMN}",
            f"best.{_PRECIPITATION_COLUMN}",
            "n_warm_weeks",
        )
    )


def get_arrival_forecasts(
    flight_status: DataFrame,
    airport_cities: DataFrame,
    postal_codes: DataFrame,
    forecast_day: DataFrame,
) -> DataFrame:
    """Return the precipitation probability for each flight's arrival city and date, as of its scheduled departure.

    `airport_cities` must have one (iata, geo_id) row per airport. To avoid fan-out by ZIP code, an
    as-of join matches each flight to at most one row of the city-level forecast history.
    """
    airports = broadcast_if_small(airport_cities.select("iata", "geo_id"))
    flights = (
        newest_messages(
            flight_status, "arrival_airport", "scheduled_departure", "scheduled_arrival"
        )
        .where(all_not_null("scheduled_departure", "scheduled_arrival"))
        .join(airports, upper("arrival_airport") == col("iata"))
        .select(
            "flight_id",
            "geo_id",
            col("scheduled_arrival").cast("date").alias("valid_date"),
            col("scheduled_departure").alias("known_at"),
        )
    )
    history = _build_precipitation_history(
        forecast_day, postal_codes.join(airports, "geo_id", "left_semi")
    )
    flight_forecasts = as_of_join(
        materialize(flights), materialize(history), ["geo_id", "valid_date"], "known_at"
    )
    return flight_forecasts.select(
        "flight_id", "geo_id", "n_zips", _PRECIPITATION_COLUMN
    ).fillna({"n_zips": 0})


def _build_precipitation_history(
    forecast_day: DataFrame, postal_codes: DataFrame
) -> DataFrame:
    """Compute mean precipitation probability per city and date, as of each forecast update to one of its ZIP codes.

    Each update adds the delta from its ZIP code's previous value to a running sum. Deltas use a
    decimal type so that superseded values cancel exactly.
    """
    value = col("value").cast("decimal(30,15)")
    previous_value = lag(value).over(
        Window.partitionBy("geo_id", "postal_code", "valid_date").orderBy("issued_at")
    )
    deltas = (
        skew_join(
            postal_codes,
            _get_values_per_issue(forecast_day, _PRECIPITATION_COLUMN),
            "postal_code",
        )
        .withColumns(
            {
                "difference": value - coalesce(previous_value, lit(0)),
                "is_first": previous_value.isNull(),
            }
        )
        .groupBy("geo_id", "valid_date", col("issued_at").alias("known_at"))
        .agg(
            F.sum("difference").alias("difference"),
            count_if("is_first").alias("new_zips"),
        )
    )
    cumulative_window = Window.partitionBy("geo_id", "valid_date").orderBy("known_at")
    n_zips = F.sum("new_zips").over(cumulative_window)
    running_total = F.sum("difference").over(cumulative_window).cast("double")
    return deltas.select(
        "geo_id",
        "valid_date",
        "known_at",
        n_zips.alias("n_zips"),
        (running_total / n_zips).alias(_PRECIPITATION_COLUMN),
    )


def coverage(
    forecast_day: DataFrame, cities: DataFrame, postal_codes: DataFrame
) -> DataFrame:
    """Count each city's ZIP codes with a temperature forecast, and report the oldest of their latest issue times."""
    latest_issue_times = (
        forecast_day.where(
            (col("country") == US_FORECAST_COUNTRY)
            & all_not_null(WEATHER_MEASURES[_TEMPERATURE_COLUMN])
        )
        .groupBy("postal_code")
        .agg(F.max("issued_at").alias("issued_at"))
    )
    city_coverage = (
        skew_join(postal_codes, latest_issue_times, "postal_code", "left")
        .groupBy("geo_id")
        .agg(
            count("postal_code").alias("n_zips"),
            count("issued_at").alias("n_forecast_zips"),
            F.min("issued_at").alias("stalest_issue"),
        )
    )
    return (
        cities.select("geo_id")
        .distinct()
        .join(city_coverage, "geo_id", "left")
        .fillna(0, ["n_zips", "n_forecast_zips"])
    )
