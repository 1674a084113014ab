SELECT state, city, station, strftime(hour_start, '%Y-%m-%d %H:%M:%S') AS from_date,
    strftime(hour_start + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS to_date,
    avg(pollutant_avg) FILTER (pollutant_id = 'PM2.5') AS pm25,
    avg(pollutant_avg) FILTER (pollutant_id = 'PM10') AS pm10,
    avg(pollutant_avg) FILTER (pollutant_id = 'NO2') AS no2,
    avg(pollutant_avg) FILTER (pollutant_id = 'CO') AS co,
    avg(pollutant_avg) FILTER (pollutant_id = 'OZONE') AS ozone
FROM usable_live
WHERE pollutant_id IN ('PM2.5', 'PM10', 'NO2', 'CO', 'OZONE')
GROUP BY ALL
