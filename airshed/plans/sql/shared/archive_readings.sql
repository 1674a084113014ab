SELECT *, CAST(observation_time AS DATE) AS date
FROM (
    SELECT state, city, station_location AS station, pollutant_id, short_label, as_number(cell) AS pollutant_avg,
        as_year_first(from_date) AS observation_time, cells.file_name, as_utc(listed_at) AS listed_at,
        as_number(wind_speed) AS wind_speed, as_number(humidity) AS humidity
    FROM (
        SELECT file_name, from_date, wind_speed, humidity, unnest([pm25, pm10, no2, co, ozone]) AS cell,
            unnest(['PM2.5 (ug/m3)', 'PM10 (ug/m3)', 'NO2 (ug/m3)', 'CO (mg/m3)', 'Ozone (ug/m3)']) AS pollutant_id,
            unnest(['PM2.5', 'PM10', 'NO2', 'CO', 'OZONE']) AS short_label
        FROM archive_rows
    ) AS cells
    JOIN station_registry AS entries ON entries.file_name = replace(cells.file_name, '.csv', '')
)
WHERE pollutant_avg IS NOT NULL
