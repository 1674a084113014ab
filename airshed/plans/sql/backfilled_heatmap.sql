SELECT latitude, longitude, pollutant_id, date, daily_avg, rounded(peak) AS daily_max, reading_count, backfilled_count
FROM (
    SELECT latitude, longitude, pollutant_id, CAST(observation_time AS DATE) AS date,
        rounded_mean(pollutant_avg) AS daily_avg, max(pollutant_avg) AS peak,
        count(*) AS reading_count, count(*) FILTER (backfilled) AS backfilled_count
    FROM backfilled_readings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND observation_time IS NOT NULL AND isfinite(pollutant_avg)
    GROUP BY ALL
)
