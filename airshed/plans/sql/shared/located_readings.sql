SELECT *, observation_time IS NOT NULL AND isfinite(pollutant_avg) AND pollutant_avg >= 0 AS usable
FROM live_readings
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
