WITH ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY date, pollutant_id ORDER BY avg_level DESC) AS INTEGER) AS ranking
    FROM (
        SELECT date, pollutant_id, state, rounded_mean(pollutant_avg) AS avg_level
        FROM usable_live
        WHERE state IS NOT NULL
        GROUP BY ALL
    )
)
SELECT today.*, earlier.ranking AS previous_ranking, earlier.ranking - today.ranking AS places_risen
FROM ranked AS today
LEFT JOIN ranked AS earlier
    ON earlier.date = today.date - 1 AND earlier.pollutant_id = today.pollutant_id AND earlier.state = today.state
