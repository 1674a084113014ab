SELECT * FROM backfilled_readings
