WITH RECURSIVE names AS (
    SELECT DISTINCT state, city, station,
        translate(trim(station, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM live_readings
    WHERE state IS NOT NULL AND city IS NOT NULL AND station != ''
), sites AS (
    SELECT DISTINCT state, city, station, latitude, longitude FROM located_readings WHERE station != ''
), links AS (
    SELECT state, city, a.station, b.station AS other FROM names AS a JOIN names AS b USING (state, city, folded)
    UNION
    SELECT state, city, a.station, b.station FROM sites AS a JOIN sites AS b USING (state, city, latitude, longitude)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.state, r.city, r.station, l.other
    FROM reached AS r
    JOIN links AS l ON r.state = l.state AND r.city = l.city AND r.other = l.station
)
SELECT state, city, station, min(other) AS canonical_station, count(*) AS name_count FROM reached GROUP BY ALL
