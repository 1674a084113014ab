SELECT file_name, state, city, agency, station_location, start_year, listed_at,
    min(listed_at) OVER stem AS first_listed_at, count(*) OVER stem AS entry_count
FROM (SELECT * REPLACE (as_utc(listed_at) AS listed_at) FROM station_registry WHERE file_name IS NOT NULL)
WINDOW stem AS (PARTITION BY file_name)
QUALIFY row_number() OVER (
    stem ORDER BY listed_at DESC, station_location DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
        agency DESC NULLS LAST, start_year DESC NULLS LAST
) = 1
