WITH hourly AS (
    SELECT state, [state, city, station] AS place, pollutant_id, hour_start, round(avg(pollutant_avg), 10) AS level
    FROM usable_archive
    GROUP BY ALL
)
SELECT a.state, a.pollutant_id AS pollutant_a, b.pollutant_id AS pollutant_b, count(*) AS pair_count,
    if(min(a.level) < max(a.level) AND min(b.level) < max(b.level), corr(a.level, b.level), NULL) AS correlation
FROM hourly AS a
JOIN hourly AS b ON a.place = b.place AND a.hour_start = b.hour_start AND a.pollutant_id < b.pollutant_id
GROUP BY ALL
