SELECT state, city, station, pollutant_id, hour_start, avg(pollutant_avg) AS level
FROM usable_readings
GROUP BY ALL
