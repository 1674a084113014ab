-- open: silver_processed_at
SELECT country, state, city, station, latitude, longitude, observation_time, pollutant_id,
    pollutant_min, pollutant_max, pollutant_avg, source_file, bronze_ingested_at
FROM all_readings
