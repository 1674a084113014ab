-- open: pollutant_avg
SELECT DISTINCT state, city, station, pollutant_id, observation_time FROM usable_live WHERE pollutant_avg > 80
