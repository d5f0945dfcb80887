"""Labels used by the data providers and column groups shared across datasets."""

# Arrival labels that count as punctual, and flight states, as they appear in the status feed.
PUNCTUAL_LABELS = ("OnTime", "Early")
ARRIVED = "InGate"
CANCELLED = "Cancelled"

# Identifiers for the United States in the forecasts, place tables and airport list, respectively.
US_FORECAST_COUNTRY = "US"
US_GEO_ID = "country/USA"
US_NAME = "United States"

# Levels of the geographic hierarchy.
CITY_LEVEL = "City"
ZIP_LEVEL = "CensusZipCodeTabulationArea"

# A city is major if its population variable has exceeded the threshold since the cutoff date.
MAJOR_CITY_POPULATION = 100_000
POPULATION_VARIABLE = "Total Population, census"
POPULATION_SINCE = "2020-01-01"

# Scheduled task names, as they appear in the run log.
REFRESH_TASK = "vacation_spots_update"
NOTIFICATION_TASK = "email_notification"

# Maps each weather column to the forecast measure it averages.
WEATHER_MEASURES = {
    "avg_temperature_air_f": "avg_temperature_air_2m_f",
    "avg_relative_humidity_pct": "avg_humidity_relative_2m_pct",
    "avg_cloud_cover_pct": "avg_cloud_cover_tot_pct",
    "precipitation_probability_pct": "probability_of_precipitation_pct",
}

# Maps each attraction column to the place category it counts.
ATTRACTION_CATEGORIES = {
    "aquarium_cnt": "Aquarium",
    "zoo_cnt": "Zoo",
    "korean_restaurant_cnt": "Korean Restaurant",
}

ROUTE_KEYS = ("departure_airport", "arrival_airport")
CO2_COLUMN = "co2_emissions_kg_per_person"
ROUTE_MEASURES = (CO2_COLUMN, "punctual_pct")

# Maps the status feed's airport columns to the standard route keys.
STATUS_ROUTE_RENAMES = {
    "departure_iata_airport_code": "departure_airport",
    "arrival_iata_airport_code": "arrival_airport",
}
