-- open: output_files
SELECT parse_dirpath(file_path) AS folder, count(document) AS packed_documents,
    count(*) - count(document) AS set_aside_files, CAST(coalesce(sum(record_count), 0) AS BIGINT) AS packed_records
FROM landed_documents
GROUP BY ALL
