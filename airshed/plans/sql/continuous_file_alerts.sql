-- open: alerted_at
SELECT station, city, state, pollutant_id, rounded(level) AS pollutant_avg,
    coalesce(as_day_first(last_update), as_year_first(last_update)) AS observation_time, file_path AS source_file
FROM (
    SELECT file_path, record ->> 'state' AS state, record ->> 'city' AS city, record ->> 'station' AS station,
        record ->> 'pollutant_id' AS pollutant_id, record ->> 'last_update' AS last_update,
        record ->> 'avg_value' AS avg_value, as_number(avg_value) AS level
    FROM (SELECT file_path, unnest(json_extract(document, '$.records[*]')) AS record FROM landed_documents)
)
WHERE station IS NOT NULL AND pollutant_id IS NOT NULL AND level > 80
