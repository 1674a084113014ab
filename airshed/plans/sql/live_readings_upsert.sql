SELECT state, city, station, pollutant_id, observation_time, pollutant_min, pollutant_max, pollutant_avg,
    source_file, bronze_ingested_at, count(*) OVER observation AS deliveries
FROM live_readings
WHERE observation_time IS NOT NULL
WINDOW observation AS (PARTITION BY state, city, station, pollutant_id, observation_time)
QUALIFY row_number() OVER (observation ORDER BY bronze_ingested_at DESC, source_file DESC, record_number DESC) = 1
