SELECT pollutant_id, count(level) AS reading_count, avg(level) AS avg_level,
    100 * sum(level) / nullif(sum(sum(level)) OVER (), 0) AS share_pct
FROM (SELECT pollutant_id, if(isfinite(pollutant_avg), pollutant_avg, NULL) AS level FROM all_readings)
GROUP BY pollutant_id
