WITH links AS (
    SELECT 'poi_addresses.poi_id' AS child, 'poi.poi_id' AS parent, poi_id IS NULL AS is_null,
           (SELECT count(*) FROM poi p WHERE p.poi_id = c.poi_id) AS matches
    FROM poi_addresses c
    UNION ALL
    SELECT 'poi_addresses.address_id', 'addresses.address_id', address_id IS NULL,
           (SELECT count(*) FROM addresses p WHERE p.address_id = c.address_id)
    FROM poi_addresses c
    UNION ALL
    SELECT 'flight_status.flight_id', 'emissions.flight_id', flight_id IS NULL,
           (SELECT count(*) FROM emissions p WHERE p.flight_id = c.flight_id)
    FROM flight_status c
    UNION ALL
    SELECT 'addresses.id_city', 'geo_index.geo_id', id_city IS NULL,
           (SELECT count(*) FROM geo_index p WHERE p.geo_id = c.id_city)
    FROM addresses c
    UNION ALL
    SELECT 'geo_timeseries.geo_id', 'geo_index.geo_id', geo_id IS NULL,
           (SELECT count(*) FROM geo_index p WHERE p.geo_id = c.geo_id)
    FROM geo_timeseries c
    UNION ALL
    SELECT 'geo_relationships.related_geo_id', 'geo_index.geo_id', related_geo_id IS NULL,
           (SELECT count(*) FROM geo_index p WHERE p.geo_id = c.related_geo_id)
    FROM geo_relationships c
)
SELECT child, parent,
       count(*) AS n_rows,
       count(*) FILTER (is_null) AS n_null,
       count(*) FILTER (matches = 0 AND NOT is_null) AS n_orphan,
       count(*) FILTER (matches = 1) AS n_single,
       count(*) FILTER (matches > 1) AS n_multiple
FROM links
GROUP BY ALL
