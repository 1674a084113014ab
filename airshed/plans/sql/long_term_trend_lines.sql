WITH points AS (
    SELECT state, pollutant_id, CAST(date_trunc('month', date) AS DATE) AS month_start, avg(pollutant_avg) AS level
    FROM usable_archive
    GROUP BY ALL
), centred AS (
    SELECT *, year(month_start) - avg(year(month_start)) OVER same_month AS dx, level - avg(level) OVER same_month AS dy
    FROM points
    WINDOW same_month AS (PARTITION BY state, pollutant_id, month(month_start))
)
SELECT state, pollutant_id, CAST(count(*) AS INTEGER) AS month_count, min(month_start) AS first_month,
    max(month_start) AS last_month, avg(level) AS avg_level, sum(dx * dy) / nullif(sum(dx * dx), 0) AS slope_per_year
FROM centred
GROUP BY ALL
