WITH gaps AS (
    SELECT state, city, station, observation_time AS last_seen,
        lead(observation_time) OVER (PARTITION BY state, city, station ORDER BY observation_time) AS resumed_at,
        (SELECT max(as_utc(bronze_ingested_at)) FROM live_envelopes) AS end_time
    FROM (SELECT DISTINCT state, city, station, observation_time FROM usable_live)
)
SELECT * EXCLUDE (end_time), date_sub('minute', last_seen, coalesce(resumed_at, end_time)) AS silent_minutes
FROM gaps
WHERE coalesce(resumed_at, end_time) > last_seen + INTERVAL 3 HOURS
