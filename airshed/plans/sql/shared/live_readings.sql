SELECT *, CAST(observation_time AS DATE) AS date
FROM typed_records
WHERE station IS NOT NULL AND pollutant_id IS NOT NULL
