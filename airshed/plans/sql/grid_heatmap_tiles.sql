SELECT zoom, CAST(floor(latitude / side) AS INTEGER) AS cell_row, CAST(floor(longitude / side) AS INTEGER) AS cell_col,
    date, pollutant_id, count(*) AS reading_count, avg(pollutant_avg) AS avg_level, max(pollutant_avg) AS max_level,
    count(DISTINCT [state, city, station]) AS station_count
FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([1, 0.25, 0.0625]) AS side FROM located_readings WHERE usable)
GROUP BY ALL
