SELECT *, false AS filled FROM hourly_levels
UNION ALL
SELECT state, city, station, pollutant_id, hour_start + to_hours(step), level + rise * step / span, true
FROM (
    SELECT *, unnest(range(1, span)) AS step
    FROM (
        SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS span,
            lead(level) OVER series - level AS rise
        FROM hourly_levels
        WINDOW series AS (PARTITION BY state, city, station, pollutant_id ORDER BY hour_start)
    )
    WHERE span BETWEEN 2 AND 4
)
