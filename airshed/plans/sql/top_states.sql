SELECT state, CAST(row_number() OVER (ORDER BY avg_level DESC, state) AS INTEGER) AS ranking, avg_level, reading_count
FROM (
    SELECT state, rounded_mean(pollutant_avg) AS avg_level, count(*) AS reading_count
    FROM all_readings
    WHERE state IS NOT NULL AND isfinite(pollutant_avg)
    GROUP BY ALL
)
QUALIFY ranking <= 10
