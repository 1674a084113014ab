SELECT state, city, station,
    translate(trim(pollutant_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS pollutant_id,
    observation_time, avg(DISTINCT pollutant_avg) AS pollutant_avg, count(DISTINCT pollutant_avg) AS distinct_values,
    count(*) AS copies, if(min(origin) = max(origin), min(origin), 'both') AS origin
FROM usable_readings
GROUP BY 1, 2, 3, 4, 5
