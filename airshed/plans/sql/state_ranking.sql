SELECT *, CAST(row_number() OVER (ORDER BY state_overall_avg DESC NULLS LAST, state NULLS FIRST) AS INTEGER) AS ranking
FROM (SELECT state, rounded_mean(pollutant_avg) AS state_overall_avg FROM live_readings GROUP BY ALL)
ORDER BY ranking
