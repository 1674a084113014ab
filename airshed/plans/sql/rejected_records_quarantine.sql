SELECT source_file, record_number, bronze_ingested_at,
    CASE
        WHEN pollutant_id IS NOT NULL THEN 'valid_station'
        WHEN station IS NOT NULL THEN 'valid_pollutant'
        ELSE 'valid_station,valid_pollutant'
    END AS failed_rules,
    state, city, station, pollutant_id, last_update, avg_value
FROM raw_records
WHERE station IS NULL OR pollutant_id IS NULL
