-- open: p50, p90, p98
SELECT state, pollutant_id, CAST(year(date) AS INTEGER) AS year, count(*) AS reading_count
FROM usable_readings
GROUP BY ALL
