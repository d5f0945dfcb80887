"""Declared schemas of the raw tables."""

# Tables delivered by external providers.
EXTERNAL_SCHEMAS = {
    "emissions": """
        estimate_id bigint, flight_id bigint, carrier_code string, departure_airport string,
        arrival_airport string, scheduled_departure timestamp_ntz, aircraft_type string, distance_km double,
        seats bigint, estimated_co2_total_tonnes double, received_at timestamp_ntz""",
    "flight_status": """
        status_id bigint, flight_id bigint, carrier_code string, flight_number int,
        departure_iata_airport_code string, arrival_iata_airport_code string,
        scheduled_departure timestamp_ntz, scheduled_arrival timestamp_ntz, flight_state string,
        arrival_delay_minutes int, arrival_actual_ingate_timeliness string, remark string,
        updated_at timestamp_ntz, received_at timestamp_ntz""",
    "forecast_day": """
        postal_code string, country string, issued_at timestamp_ntz, valid_date date,
        avg_temperature_air_2m_f double, avg_humidity_relative_2m_pct double, avg_cloud_cover_tot_pct double,
        probability_of_precipitation_pct double""",
    "geo_timeseries": "geo_id string, variable_name string, date date, value double",
    "geo_index": "geo_id string, geo_name string, level string",
    "geo_relationships": """
        geo_id string, geo_name string, level string,
        related_geo_id string, related_geo_name string, related_level string""",
    "poi": "poi_id string, poi_name string, category_main string",
    "poi_addresses": "poi_id string, address_id string",
    "addresses": """
        address_id string, street string, id_city string, id_country string, latitude double, longitude double""",
}

# Tables maintained internally.
INTERNAL_SCHEMAS = {
    "run_log": """
        run_id bigint, deployment_id bigint, environment string, name string, state string,
        scheduled_time timestamp_ntz, started_time timestamp_ntz, completed_time timestamp_ntz,
        predecessor_run_id bigint, error_message string""",
    "home_documents": "file_id bigint, recipient string, uploaded_at timestamp_ntz, content string",
    "stage_files": "path string, content string",
}

SCHEMAS = EXTERNAL_SCHEMAS | INTERNAL_SCHEMAS

# Tables required only by deployments that include attractions.
ATTRACTION_TABLES = ("poi", "poi_addresses", "addresses")

# Maps each feed table to the column that records when a row became available.
AVAILABLE_AT_COLUMNS = {
    "emissions": "received_at",
    "flight_status": "received_at",
    "forecast_day": "issued_at",
}
