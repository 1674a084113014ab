SELECT date, state, pollutant_id,
    CAST(row_number() OVER (
        PARTITION BY date, state, pollutant_id ORDER BY peak_level DESC, city NULLS FIRST, station
    ) AS INTEGER) AS ranking,
    city, station, peak_level, peak_time
FROM (
    SELECT date, state, pollutant_id, city, station, max(pollutant_avg) AS peak_level,
        first(observation_time ORDER BY pollutant_avg DESC, observation_time) AS peak_time
    FROM usable_live
    GROUP BY ALL
)
QUALIFY ranking <= 3
