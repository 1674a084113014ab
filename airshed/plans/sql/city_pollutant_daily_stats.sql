SELECT state, city, pollutant_id, date,
    min(pollutant_min) FILTER (isfinite(pollutant_min)) AS daily_min,
    avg(pollutant_avg) FILTER (isfinite(pollutant_avg)) AS daily_avg,
    max(pollutant_max) FILTER (isfinite(pollutant_max)) AS daily_max,
    count(DISTINCT station) FILTER (isfinite(pollutant_avg)) AS station_count
FROM (
    SELECT DISTINCT state, city, station, pollutant_id, observation_time, date,
        pollutant_min, pollutant_avg, pollutant_max
    FROM live_readings
    WHERE observation_time IS NOT NULL
)
GROUP BY ALL
