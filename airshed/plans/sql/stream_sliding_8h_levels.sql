SELECT state, city, station, pollutant_id, window_start, window_start + INTERVAL 8 HOURS AS window_end,
    avg(pollutant_avg) AS avg_level, count(*) AS reading_count, max(pollutant_avg) AS max_level
FROM (SELECT *, hour_start - to_hours(unnest(range(8))) AS window_start FROM usable_live)
GROUP BY ALL
HAVING exact_sum(pollutant_avg) > 80 * count(*)
