-- open: city, station, observation_time, pollutant_avg
SELECT state, pollutant_id, CAST(unnest(generate_series(1, least(stratum_size, 100))) AS INTEGER) AS draw, stratum_size,
    stratum_size / least(stratum_size, 100) AS weight
FROM (SELECT state, pollutant_id, count(*) AS stratum_size FROM usable_readings GROUP BY ALL)
