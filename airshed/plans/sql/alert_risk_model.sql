-- open: probability
WITH peaks AS (
    SELECT state, city, station, pollutant_id, hour_start, max(pollutant_avg) AS current_peak
    FROM usable_live
    GROUP BY ALL
)
SELECT present.*, later.current_peak > 80 AS exceeded
FROM peaks AS present
JOIN peaks AS later
    ON later.hour_start = present.hour_start + INTERVAL 3 HOURS
    AND later.state IS NOT DISTINCT FROM present.state AND later.city IS NOT DISTINCT FROM present.city
    AND later.station = present.station AND later.pollutant_id = present.pollutant_id
WHERE present.hour_start >= '2024-03-02'
