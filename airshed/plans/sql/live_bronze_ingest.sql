-- open: bronze_ingested_at
SELECT file_path AS source_file, document ->> '$.title' AS title, TRY_CAST(document ->> '$.total' AS BIGINT) AS total,
    TRY_CAST(document ->> '$.count' AS BIGINT) AS count, record_count, document IS NULL AS corrupt
FROM landed_documents
WHERE NOT blank
