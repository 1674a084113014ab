SELECT ingest_date, rule_name, action, count(*) FILTER (ok) AS passed, count(*) FILTER (NOT ok) AS failed
FROM (
    SELECT CAST(bronze_ingested_at AS DATE) AS ingest_date,
        unnest(['valid_station', 'valid_pollutant', 'valid_coordinates']) AS rule_name,
        unnest(['drop', 'drop', 'monitor']) AS action,
        unnest([station IS NOT NULL, pollutant_id IS NOT NULL, latitude IS NOT NULL AND longitude IS NOT NULL]) AS ok
    FROM typed_records
)
GROUP BY ALL
