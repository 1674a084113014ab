-- open: silver_processed_at
SELECT * EXCLUDE (record_number, date) FROM live_readings
