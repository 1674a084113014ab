SELECT replace(file_path, '.csv', '') AS stem, as_year_first(from_date) AS observation_time,
    regexp_extract(name, '^(.*) \((.*)\)$', 1) AS measure, regexp_extract(name, '^(.*) \((.*)\)$', 2) AS unit,
    as_number(cell) AS value
FROM (
    SELECT file_path, cells[list_position(header, 'From Date')] AS from_date, unnest(header) AS name,
        unnest(cells) AS cell
    FROM csv_lines
    WHERE in_station_file AND is_data
)
WHERE name LIKE '% (%)' AND isfinite(value)
