WITH bands AS (
    SELECT pollutant_id, unnest([0] || ends) AS low, unnest(ends || [2 * ends[5] - ends[4]]) AS high,
        unnest([0, 50, 100, 200, 300, 400]) AS low_index, unnest([50, 100, 200, 300, 400, 500]) AS high_index,
        unnest(['good', 'satisfactory', 'moderate', 'poor', 'very poor', 'severe']) AS category
    FROM (VALUES
        ('PM2.5', [30, 60, 90, 120, 250]), ('PM10', [50, 100, 250, 350, 430]), ('NO2', [40, 80, 180, 280, 400]),
        ('CO', [1, 2, 10, 17, 34]), ('OZONE', [50, 100, 168, 208, 748]), ('SO2', [40, 80, 380, 800, 1600]),
        ('NH3', [200, 400, 800, 1200, 1800])
    ) AS scale(pollutant_id, ends)
), hours AS (
    SELECT state, city, station, date, pollutant_id, avg(pollutant_avg) AS hourly,
        CASE WHEN count(*) OVER eight_hours >= 6 THEN avg(avg(pollutant_avg)) OVER eight_hours END AS rolling
    FROM usable_readings
    GROUP BY state, city, station, date, pollutant_id, hour_start
    WINDOW eight_hours AS (
        PARTITION BY state, city, station, pollutant_id ORDER BY hour_start RANGE INTERVAL 7 HOURS PRECEDING)
), pollutant_days AS (
    SELECT state, city, station, date, pollutant_id,
        round(if(pollutant_id IN ('CO', 'OZONE'), max(rolling), avg(hourly)), 11) AS level
    FROM hours
    GROUP BY state, city, station, date, pollutant_id
    HAVING count(*) >= 16 AND level IS NOT NULL
)
SELECT state, city, station, date,
    round(least(low_index + (high_index - low_index) * (level - low) / (high - low), 500), 9) AS index_value,
    category, pollutant_id AS leading_pollutant, count(*) OVER station_day AS pollutant_count
FROM pollutant_days JOIN bands USING (pollutant_id)
WHERE (level > low OR low = 0) AND (level <= high OR category = 'severe')
WINDOW station_day AS (PARTITION BY state, city, station, date)
QUALIFY pollutant_count >= 3 AND bool_or(pollutant_id LIKE 'PM%') OVER station_day
    AND row_number() OVER (PARTITION BY state, city, station, date ORDER BY index_value DESC, pollutant_id) = 1
