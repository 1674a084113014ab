WITH marked AS (
    SELECT *, observation_time <= lag(observation_time) OVER series + INTERVAL 2 HOURS AS continues
    FROM usable_live
    WHERE pollutant_avg > 80
    WINDOW series AS (PARTITION BY state, city, station, pollutant_id ORDER BY observation_time)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER series AS episode
    FROM marked
    WINDOW series AS (PARTITION BY state, city, station, pollutant_id ORDER BY observation_time)
)
SELECT state, city, station, pollutant_id, min(observation_time) AS episode_start, max(observation_time) AS episode_end,
    count(DISTINCT observation_time) AS observation_count, max(pollutant_avg) AS peak_level
FROM numbered
GROUP BY state, city, station, pollutant_id, episode
