SELECT CASE grouping(state, city, station)
        WHEN 0 THEN 'station' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'network'
    END AS grain,
    state, city, station, pollutant_id, year, count(*) AS reading_count, avg(pollutant_avg) AS avg_level,
    max(pollutant_avg) AS max_level, count(*) FILTER (pollutant_avg > 80) AS above_count
FROM (SELECT *, CAST(year(date) AS INTEGER) AS year FROM usable_readings)
GROUP BY pollutant_id, year, ROLLUP (state, city, station)
