-- open: ingested_at
SELECT country, state, city, station, as_number(latitude) AS latitude, as_number(longitude) AS longitude,
    last_update, pollutant_id, as_number(min_value) AS pollutant_min, as_number(max_value) AS pollutant_max,
    as_number(avg_value) AS pollutant_avg, file_path AS source_file
FROM (
    SELECT file_path, record ->> 'country' AS country, record ->> 'state' AS state, record ->> 'city' AS city,
        record ->> 'station' AS station, record ->> 'latitude' AS latitude, record ->> 'longitude' AS longitude,
        record ->> 'last_update' AS last_update, record ->> 'pollutant_id' AS pollutant_id,
        record ->> 'min_value' AS min_value, record ->> 'max_value' AS max_value, record ->> 'avg_value' AS avg_value
    FROM (SELECT file_path, unnest(json_extract(document, '$.records[*]')) AS record FROM landed_documents)
)
