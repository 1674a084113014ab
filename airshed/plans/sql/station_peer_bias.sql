WITH hourly AS (
    SELECT state, city, station, pollutant_id, hour_start, avg(pollutant_avg) AS level FROM usable_live GROUP BY ALL
), compared AS (
    SELECT own.*, avg(peer.level) AS peer_level
    FROM hourly AS own
    JOIN hourly AS peer USING (state, city, pollutant_id, hour_start)
    WHERE own.station != peer.station
    GROUP BY ALL
)
SELECT state, city, station, pollutant_id, count(*) AS hours_compared, avg(level) AS own_avg,
    avg(peer_level) AS peer_avg, avg(level) / nullif(avg(peer_level), 0) AS bias_ratio
FROM compared
GROUP BY ALL
