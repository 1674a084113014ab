SELECT *, first(cells) OVER (PARTITION BY file_path ORDER BY line_number) AS header,
    line_number > 1 AND regexp_matches(line, '\S') AS is_data,
    NOT contains(file_path, '/') AND ends_with(file_path, '.csv') AS in_station_file
FROM (
    SELECT *, [
        if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS cells
    FROM (
        SELECT file_path, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
        FROM (SELECT file_path, regexp_split_to_array(ltrim(file_text, chr(65279)), '\r?\n') AS lines FROM archive_files)
    )
)
