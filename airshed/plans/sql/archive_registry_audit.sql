SELECT stem, coalesce(files.lines, 0) AS archive_row_count, coalesce(entries.lines, 0) AS registry_row_count,
    coalesce(stations, 0) AS station_count,
    CASE
        WHEN entries.lines IS NULL THEN 'unregistered'
        WHEN files.lines IS NULL THEN 'unused'
        WHEN stations > 1 THEN 'conflicting'
        WHEN entries.lines > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status
FROM (SELECT replace(file_name, '.csv', '') AS stem, count(*) AS lines FROM archive_rows GROUP BY ALL) AS files
FULL JOIN (
    SELECT file_name AS stem, count(*) AS lines, count(DISTINCT [state, city, station_location]) AS stations
    FROM station_registry
    WHERE file_name IS NOT NULL
    GROUP BY ALL
) AS entries USING (stem)
