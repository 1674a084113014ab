SELECT station, city, state, pollutant_id, rounded(level) AS pollutant_avg,
    coalesce(as_day_first(last_update), as_year_first(last_update)) AS observation_time,
    CAST(fetched_at AS DATE) AS landing_date, if(fetched_at < '2024-03-07 12:00:00', 1, 2) AS run_number
FROM (
    SELECT fetched_at, record ->> 'state' AS state, record ->> 'city' AS city, record ->> 'station' AS station,
        record ->> 'pollutant_id' AS pollutant_id, record ->> 'last_update' AS last_update,
        record ->> 'avg_value' AS avg_value, as_number(avg_value) AS level
    FROM (
        SELECT fetched_at, unnest(json_extract(document, '$.records[*]')) AS record
        FROM judged_polls
        WHERE outcome = 'landed'
    )
)
WHERE station IS NOT NULL AND pollutant_id IS NOT NULL AND level > 80
