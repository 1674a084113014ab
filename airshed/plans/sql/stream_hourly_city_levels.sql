SELECT state, city, pollutant_id, hour_start, count(*) AS reading_count, avg(pollutant_avg) AS avg_level,
    max(pollutant_avg) AS max_level, count(*) FILTER (pollutant_avg > 80) AS above_count
FROM usable_live
GROUP BY ALL
