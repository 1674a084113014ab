SELECT state, city, station, pollutant_id, observation_time AS latest_time, level AS latest_level,
    lead(observation_time) OVER newest_first AS previous_time, lead(level) OVER newest_first AS previous_level,
    level > 80 AS hazardous
FROM (
    SELECT state, city, station, pollutant_id, observation_time,
        first(pollutant_avg ORDER BY bronze_ingested_at DESC, pollutant_avg DESC) AS level
    FROM usable_live
    GROUP BY ALL
)
WINDOW newest_first AS (PARTITION BY state, city, station, pollutant_id ORDER BY observation_time DESC)
QUALIFY row_number() OVER newest_first = 1
