"""SQL definitions of the silver layer views, which any session using the catalog can query.

Views reference raw files and other views by name, so new files and replaced views are visible immediately.
`plans.silver` produces the same rows with the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Callable
from string import Formatter
from typing import NamedTuple

from sunward import vocabulary
from sunward.functions.measures import KG_PER_TONNE
from sunward.plans.datasets import CityScope
from sunward.sources.catalog import literal
from sunward.sources.schemas import EXTERNAL_SCHEMAS
from sunward.vocabulary import (
    ATTRACTION_CATEGORIES,
    CO2_COLUMN,
    ROUTE_KEYS,
    ROUTE_MEASURES,
    STATUS_ROUTE_RENAMES,
    WEATHER_MEASURES,
)

CITY_FUNCTION = "get_city_for_airport"


class View(NamedTuple):
    """A view's columns and query template. Each placeholder names a raw table, a silver object or a constant."""

    columns: tuple[str, ...]
    query: str


# Listed in dependency order: each view comes after the views it reads.
VIEWS = {
    "flight_emissions": View(
        (*ROUTE_KEYS, CO2_COLUMN),
        """
        SELECT departure_airport, arrival_airport,
               avg(try_divide(estimated_co2_total_tonnes, seats) * {kg_per_tonne}) AS co2
        FROM {emissions}
        WHERE seats != 0 AND estimated_co2_total_tonnes IS NOT NULL
        GROUP BY ALL""",
    ),
    "flight_punctuality": View(
        (*STATUS_ROUTE_RENAMES, "punctual_pct"),
        """
        SELECT departure_iata_airport_code, arrival_iata_airport_code,
               count_if(arrival_actual_ingate_timeliness IN ({punctual_labels})) / count(*) * 100 AS punctual_pct
        FROM {flight_status}
        WHERE arrival_actual_ingate_timeliness IS NOT NULL
        GROUP BY ALL""",
    ),
    "flights_from_home": View(
        (*ROUTE_KEYS, "arrival_city", *ROUTE_MEASURES),
        """
        SELECT departure_airport, arrival_airport, {get_city_for_airport}(arrival_airport) AS arrival_city,
               co2_emissions_kg_per_person, punctual_pct
        FROM {flight_emissions} JOIN {flight_punctuality}
          ON departure_airport = departure_iata_airport_code AND arrival_airport = arrival_iata_airport_code
        WHERE departure_airport = (SELECT airport FROM {home})""",
    ),
    "weather_forecast": View(
        ("postal_code", *WEATHER_MEASURES),
        "SELECT postal_code, {forecast_means} FROM {forecast_day} WHERE country = {forecast_country} GROUP BY ALL",
    ),
    "major_us_cities": View(
        ("geo_id", "geo_name", "total_population"),
        """
        WITH peaks AS (
            SELECT geo_id, max(value) AS total_population
            FROM {geo_timeseries}
            WHERE variable_name = {population_variable} AND date >= DATE {population_since}
              AND value > {population_above}
            GROUP BY ALL)
        SELECT geo_id, geo_name, total_population
        FROM peaks JOIN (SELECT DISTINCT geo_id, geo_name FROM {geo_index} WHERE level = {city_level}) USING (geo_id)
        WHERE geo_id IN (SELECT related_geo_id FROM {geo_relationships} WHERE geo_id = {country})
        ORDER BY total_population DESC, geo_id""",
    ),
    "zip_codes_in_city": View(
        ("city_geo_id", "city_geo_name", "zip_geo_id", "zip_geo_name"),
        """
        WITH edges AS (SELECT * FROM {geo_relationships})
        SELECT city.geo_id, city.geo_name, city.related_geo_id, city.related_geo_name
        FROM edges AS city JOIN edges AS country ON country.related_geo_id = city.geo_id
        WHERE country.geo_id = {country} AND city.level = {city_level} AND city.related_level = {zip_level}
        ORDER BY city.geo_id, city.related_geo_id""",
    ),
    "weather_joined_with_major_cities": View(
        ("geo_id", "geo_name", "total_population", *WEATHER_MEASURES),
        """
        WITH weather AS (
            SELECT city_geo_id AS geo_id, {city_means}
            FROM {zip_codes_in_city} JOIN {weather_forecast} ON zip_geo_name = postal_code
            GROUP BY ALL)
        SELECT * FROM {major_us_cities} JOIN weather USING (geo_id)""",
    ),
    "attractions": View(
        ("geo_id", "geo_name", *ATTRACTION_CATEGORIES),
        """
        WITH per_place AS (
            SELECT poi_id, {category_counts} FROM {poi} WHERE category_main IN ({categories}) GROUP BY ALL),
        per_address AS (
            SELECT address_id, {category_sums} FROM {poi_addresses} JOIN per_place USING (poi_id) GROUP BY ALL),
        per_city AS (
            SELECT id_city AS geo_id, {category_sums}
            FROM {addresses} JOIN per_address USING (address_id)
            WHERE id_country = {country}
            GROUP BY ALL)
        SELECT * EXCEPT (total_population) FROM {major_us_cities} JOIN per_city USING (geo_id)""",
    ),
}


def _template_constants(scope: CityScope) -> dict[str, str]:
    counts = [
        f"count_if(category_main = {literal(label)}) AS {name}"
        for name, label in ATTRACTION_CATEGORIES.items()
    ]
    return {
        "kg_per_tonne": str(KG_PER_TONNE),
        "punctual_labels": ", ".join(map(literal, vocabulary.PUNCTUAL_LABELS)),
        "forecast_means": ", ".join(
            f"avg({measure}) AS {name}" for name, measure in WEATHER_MEASURES.items()
        ),
        "city_means": ", ".join(f"avg({name}) AS {name}" for name in WEATHER_MEASURES),
        "categories": ", ".join(map(literal, ATTRACTION_CATEGORIES.values())),
        "category_counts": ", ".join(counts),
        "category_sums": ", ".join(
            f"sum({name}) AS {name}" for name in ATTRACTION_CATEGORIES
        ),
        "city_level": literal(vocabulary.CITY_LEVEL),
        "zip_level": literal(vocabulary.ZIP_LEVEL),
        "country": literal(scope.country_geo_id),
        "forecast_country": literal(scope.forecast_country),
        "population_variable": literal(scope.population_variable),
        "population_since": literal(scope.population_since),
        "population_above": f"{float(scope.population_above)}D",
    }


def render_view_query(
    view_name: str,
    silver_db: str,
    resolve_table: Callable[[str], str],
    scope: CityScope,
) -> str:
    """Render a view's query for the database `silver_db`. `resolve_table` maps each raw table to its SQL name."""
    query = VIEWS[view_name].query
    fields = {field for _, field, _, _ in Formatter().parse(query) if field}
    names = {
        field: (
            resolve_table(field)
            if field in EXTERNAL_SCHEMAS
            else f"{silver_db}.{field}"
        )
        for field in fields
    }
    return query.format_map(names | _template_constants(scope))
