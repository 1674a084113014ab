SELECT state, city, dominant AS pollutant_id, count(*) AS dominant_hours,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY state, city) AS share_pct
FROM (
    SELECT state, city, first(pollutant_id ORDER BY pollutant_avg DESC, pollutant_id) AS dominant
    FROM usable_readings
    GROUP BY state, city, station, hour_start
    HAVING max(pollutant_avg) > 80
)
GROUP BY state, city, dominant
