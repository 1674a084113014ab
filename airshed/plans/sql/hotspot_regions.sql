WITH RECURSIVE cells AS (
    SELECT date, pollutant_id, CAST([floor(latitude * 8), floor(longitude * 8)] AS INTEGER[]) AS cell,
        max(pollutant_avg) AS peak_level
    FROM located_readings
    WHERE usable
    GROUP BY ALL
    HAVING peak_level > 80
), reached AS (
    SELECT *, cell AS other FROM cells
    UNION
    SELECT r.date, r.pollutant_id, r.cell, r.peak_level, c.cell
    FROM reached AS r
    JOIN cells AS c ON r.date = c.date AND r.pollutant_id = c.pollutant_id
    WHERE abs(r.other[1] - c.cell[1]) <= 1 AND abs(r.other[2] - c.cell[2]) <= 1
)
SELECT date, pollutant_id, cell[1] AS cell_row, cell[2] AS cell_col, peak_level,
    min(other)[1] AS region_row, min(other)[2] AS region_col, count(*) AS region_cells
FROM reached
GROUP BY date, pollutant_id, cell, peak_level
