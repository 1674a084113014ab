WITH sites AS (
    SELECT date, pollutant_id, latitude, longitude, avg(pollutant_avg) AS level
    FROM located_readings
    WHERE usable
    GROUP BY ALL
), reach AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(grid_row / 8 - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(grid_row / 8)) * sin(radians(grid_col / 8 - longitude) / 2) ** 2
    ))) AS distance
    FROM (
        SELECT *, CAST(unnest(range(-1440, 1440)) AS INTEGER) AS grid_col
        FROM (
            SELECT *, CAST(floor(latitude * 8) + unnest(range(-3, 4)) AS INTEGER) AS grid_row
            FROM (SELECT DISTINCT latitude, longitude FROM sites)
        )
        WHERE abs(grid_row) <= 720
    )
    WHERE distance <= 25
)
SELECT date, pollutant_id, grid_row, grid_col, count(*) AS site_count,
    sum(level / greatest(distance, 1) ** 2) / sum(1 / greatest(distance, 1) ** 2) AS estimate
FROM sites
JOIN reach USING (latitude, longitude)
GROUP BY ALL
