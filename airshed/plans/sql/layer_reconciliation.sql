WITH documents AS (
    SELECT CAST(as_utc(bronze_ingested_at) AS DATE) AS ingest_date, count(*) AS document_count,
        count(*) FILTER (coalesce(len(records), 0) = 0) AS empty_documents,
        count(*) FILTER (count != coalesce(len(records), 0)) AS miscounted_documents,
        CAST(coalesce(sum(len(records)), 0) AS BIGINT) AS record_count
    FROM live_envelopes
    GROUP BY ALL
), readings AS (
    SELECT CAST(bronze_ingested_at AS DATE) AS ingest_date, count(*) AS kept,
        count(*) FILTER (observation_time IS NULL) AS undated, count(*) FILTER (pollutant_avg > 80) AS alerts
    FROM live_readings
    GROUP BY ALL
)
SELECT documents.*, record_count - coalesce(kept, 0) AS dropped_count, coalesce(kept, 0) AS silver_count,
    coalesce(undated, 0) AS undated_count, coalesce(alerts, 0) AS alert_count
FROM documents
LEFT JOIN readings USING (ingest_date)
