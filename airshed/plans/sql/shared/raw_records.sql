SELECT source_file, bronze_ingested_at, record_number, record.*
FROM (
    SELECT source_file, as_utc(bronze_ingested_at) AS bronze_ingested_at,
        CAST(generate_subscripts(records, 1) AS INTEGER) AS record_number, unnest(records) AS record
    FROM live_envelopes
)
