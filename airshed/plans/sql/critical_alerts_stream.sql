SELECT station, city, state, pollutant_id, rounded(r.pollutant_avg) AS pollutant_avg, observation_time
FROM live_readings AS r
WHERE r.pollutant_avg > 80
