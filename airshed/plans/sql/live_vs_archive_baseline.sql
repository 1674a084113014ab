SELECT state, city, pollutant_id, date, live_avg, baseline_avg, coalesce(readings, 0) AS baseline_count,
    live_avg / nullif(baseline_avg, 0) AS baseline_ratio
FROM (
    SELECT state, city, pollutant_id, date, month(date) AS month, avg(pollutant_avg) AS live_avg
    FROM usable_live
    GROUP BY ALL
)
LEFT JOIN (
    SELECT state, city, short_label AS pollutant_id, month(date) AS month, avg(pollutant_avg) AS baseline_avg,
        count(*) AS readings
    FROM usable_archive
    GROUP BY ALL
) USING (state, city, pollutant_id, month)
