SELECT nullif(cells[list_position(header, 'file_name')], '') AS file_name,
    nullif(cells[list_position(header, 'state')], '') AS state,
    nullif(cells[list_position(header, 'city')], '') AS city,
    nullif(cells[list_position(header, 'agency')], '') AS agency,
    nullif(cells[list_position(header, 'station_location')], '') AS station_location,
    TRY_CAST(regexp_extract(cells[list_position(header, 'start_year')], '^\s*[+-]?\d+\s*$') AS INTEGER) AS start_year
FROM csv_lines
WHERE regexp_full_match(file_path, 'station_info/[^/]+') AND is_data
