SELECT source_file, CAST(row_number() OVER (ORDER BY e.bronze_ingested_at DESC, source_file DESC) AS INTEGER) AS recency,
    as_utc(e.bronze_ingested_at) AS bronze_ingested_at, title, total, count, records
FROM live_envelopes AS e
QUALIFY recency <= 5
