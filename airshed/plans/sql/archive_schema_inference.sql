SELECT *,
    CASE
        WHEN filled_cells > 0 AND number_cells = filled_cells THEN 'double'
        WHEN filled_cells > 0 AND time_cells = filled_cells THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM (
    SELECT column_name, count(DISTINCT file_path) AS file_count, count(nullif(cell, '')) AS filled_cells,
        count(as_number(cell)) AS number_cells, count(as_year_first(cell)) AS time_cells
    FROM (
        SELECT file_path, unnest(header) AS column_name, unnest(if(is_data, cells, [])) AS cell
        FROM csv_lines
        WHERE in_station_file
    )
    WHERE column_name != ''
    GROUP BY ALL
)
