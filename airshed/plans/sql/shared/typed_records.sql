SELECT country, state, city, station, as_number(latitude) AS latitude, as_number(longitude) AS longitude,
    coalesce(as_day_first(last_update), as_year_first(last_update)) AS observation_time, pollutant_id,
    as_number(min_value) AS pollutant_min, as_number(max_value) AS pollutant_max,
    as_number(avg_value) AS pollutant_avg, source_file, bronze_ingested_at, record_number
FROM raw_records
