SELECT file_path AS file_name,
    nullif(cells[list_position(header, 'From Date')], '') AS from_date,
    nullif(cells[list_position(header, 'PM2.5 (ug/m3)')], '') AS pm25,
    nullif(cells[list_position(header, 'PM10 (ug/m3)')], '') AS pm10,
    nullif(cells[list_position(header, 'NO2 (ug/m3)')], '') AS no2,
    nullif(cells[list_position(header, 'CO (mg/m3)')], '') AS co,
    nullif(cells[list_position(header, 'Ozone (ug/m3)')], '') AS ozone
FROM csv_lines
WHERE in_station_file AND is_data
