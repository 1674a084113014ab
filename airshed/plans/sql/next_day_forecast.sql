-- open: forecast
WITH hourly AS (
    SELECT [state, city, station, pollutant_id] AS series, hour_start, avg(pollutant_avg) AS level
    FROM usable_live
    GROUP BY ALL
), trained AS (
    SELECT series, avg(level) AS baseline FROM hourly WHERE hour_start < '2024-03-02' GROUP BY ALL HAVING count(*) >= 24
)
SELECT series[1] AS state, series[2] AS city, series[3] AS station, series[4] AS pollutant_id, hour_start,
    level AS actual, baseline
FROM (SELECT *, TIMESTAMP '2024-03-02' + to_hours(unnest(range(24))) AS hour_start FROM trained)
LEFT JOIN hourly USING (series, hour_start)
