WITH points AS (
    SELECT state, city, station, pollutant_id, observation_time, max(pollutant_avg) AS level
    FROM usable_readings
    GROUP BY ALL
), marked AS (
    SELECT *, level = lag(level) OVER series
        AND observation_time <= lag(observation_time) OVER series + INTERVAL 1 HOUR AS continues
    FROM points
    WINDOW series AS (PARTITION BY state, city, station, pollutant_id ORDER BY observation_time)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER series AS run
    FROM marked
    WINDOW series AS (PARTITION BY state, city, station, pollutant_id ORDER BY observation_time)
)
SELECT state, city, station, pollutant_id, min(observation_time) AS run_start, max(observation_time) AS run_end,
    count(*) AS point_count, min(level) AS stuck_value
FROM numbered
GROUP BY state, city, station, pollutant_id, run
HAVING count(*) >= 6
