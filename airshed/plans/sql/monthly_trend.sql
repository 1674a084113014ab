SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, pollutant_id, avg(pollutant_avg) AS avg_level,
    count(*) AS reading_count
FROM all_readings
WHERE date IS NOT NULL AND isfinite(pollutant_avg)
GROUP BY ALL
