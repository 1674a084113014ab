SELECT state, date, count(*) AS observation_count, median(delay) AS median_lag_minutes, max(delay) AS max_lag_minutes,
    count(*) FILTER (delay > 180) AS late_count, count(*) FILTER (delay < 0) AS early_count
FROM (
    SELECT state, date, (epoch_us(min(bronze_ingested_at)) - epoch_us(observation_time)) / 60000000 AS delay
    FROM live_readings
    WHERE observation_time IS NOT NULL
    GROUP BY state, city, station, pollutant_id, observation_time, date
)
GROUP BY ALL
