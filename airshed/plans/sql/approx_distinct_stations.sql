-- open: station_estimate
SELECT pollutant_id, grain, CAST(period AS DATE) AS period_start, count(*) AS reading_count
FROM (
    SELECT pollutant_id, unnest(['month', 'year', 'all']) AS grain,
        unnest([date_trunc('month', date), date_trunc('year', date), NULL]) AS period
    FROM usable_readings
)
GROUP BY ALL
