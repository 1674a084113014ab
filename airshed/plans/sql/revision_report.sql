SELECT state, pollutant_id, date, count(*) AS observation_count,
    count(*) FILTER (first_level != last_level) AS revised_count,
    avg(abs(last_level - first_level)) FILTER (first_level != last_level) AS avg_change,
    count(*) FILTER (first_level > 80 AND last_level <= 80) AS false_alerts,
    count(*) FILTER (first_level <= 80 AND last_level > 80) AS late_alerts
FROM (
    SELECT state, city, station, pollutant_id, date, observation_time,
        first(pollutant_avg ORDER BY bronze_ingested_at, pollutant_avg DESC) AS first_level,
        first(pollutant_avg ORDER BY bronze_ingested_at DESC, pollutant_avg DESC) AS last_level
    FROM usable_live
    GROUP BY ALL
)
GROUP BY ALL
