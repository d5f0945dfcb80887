WITH counted(source, n_rows, names, filled) AS (
    SELECT 'emissions', (SELECT count(*) FROM emissions), json_keys(to_json(c)), to_json(c) ->> '$.*'
    FROM (SELECT count(COLUMNS(*)) FROM emissions) c
    UNION ALL
    SELECT 'flight_status', (SELECT count(*) FROM flight_status), json_keys(to_json(c)), to_json(c) ->> '$.*'
    FROM (SELECT count(COLUMNS(*)) FROM flight_status) c
    UNION ALL
    SELECT 'forecast_day', (SELECT count(*) FROM forecast_day), json_keys(to_json(c)), to_json(c) ->> '$.*'
    FROM (SELECT count(COLUMNS(*)) FROM forecast_day) c
    UNION ALL
    SELECT 'geo_timeseries', (SELECT count(*) FROM geo_timeseries), json_keys(to_json(c)), to_json(c) ->> '$.*'
    FROM (SELECT count(COLUMNS(*)) FROM geo_timeseries) c
    UNION ALL
    SELECT 'geo_index', (SELECT count(*) FROM geo_index), json_keys(to_json(c)), to_json(c) ->> '$.*'
    FROM (SELECT count(COLUMNS(*)) FROM geo_index) c
    UNION ALL
    SELECT 'geo_relationships', (SELECT count(*) FROM geo_relationships), json_keys(to_json(c)), to_json(c) ->> '$.*'
    FROM (SELECT count(COLUMNS(*)) FROM geo_relationships) c
    UNION ALL
    SELECT 'poi', (SELECT count(*) FROM poi), json_keys(to_json(c)), to_json(c) ->> '$.*'
    FROM (SELECT count(COLUMNS(*)) FROM poi) c
    UNION ALL
    SELECT 'poi_addresses', (SELECT count(*) FROM poi_addresses), json_keys(to_json(c)), to_json(c) ->> '$.*'
    FROM (SELECT count(COLUMNS(*)) FROM poi_addresses) c
    UNION ALL
    SELECT 'addresses', (SELECT count(*) FROM addresses), json_keys(to_json(c)), to_json(c) ->> '$.*'
    FROM (SELECT count(COLUMNS(*)) FROM addresses) c
)
SELECT source, unnest(names) AS column_name, n_rows, n_rows - unnest(filled)::BIGINT AS n_null FROM counted
