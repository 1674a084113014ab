SELECT file_name, state, city, station, pollutant_id, pollutant_avg, observation_time, listed_at
FROM archive_readings
QUALIFY min(listed_at) OVER (PARTITION BY file_name) >= '2024-02-25'
