SELECT state, pollutant_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
    count(*) FILTER (isfinite(pollutant_avg)) AS reading_count,
    avg(pollutant_avg) FILTER (isfinite(pollutant_avg)) AS avg_level
FROM all_readings
GROUP BY ALL
