SELECT DISTINCT state, city, station, observation_time, fine.pollutant_avg AS pm25, coarse.pollutant_avg AS pm10,
    pm25 / nullif(pm10, 0) AS fine_ratio, pm25 > pm10 AS implausible
FROM usable_live AS fine
JOIN usable_live AS coarse USING (state, city, station, observation_time)
WHERE fine.pollutant_id = 'PM2.5' AND coarse.pollutant_id = 'PM10'
