SELECT *, date_trunc('hour', observation_time) AS hour_start
FROM archive_readings
WHERE observation_time IS NOT NULL AND isfinite(pollutant_avg) AND pollutant_avg >= 0
