-- open: silver_processed_at
SELECT state, city, station, pollutant_id, pollutant_avg, observation_time FROM archive_readings
