SELECT file_path AS source_file,
    CASE WHEN modified_at < '2024-03-04' THEN 1 WHEN modified_at < '2024-03-05' THEN 2 ELSE 3 END AS run_number,
    TRY_CAST(document ->> '$.revision' AS BIGINT) AS revision,
    TRY_CAST(document ->> '$.review.provisional' AS BOOLEAN) AS provisional,
    coalesce(record_count, 0) AS record_count,
    CAST(coalesce(list_count(json_extract_string(document, '$.records[*].unit')), 0) AS INTEGER) AS records_with_unit
FROM landed_documents
WHERE NOT blank
