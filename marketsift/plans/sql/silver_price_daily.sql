-- uses: stream_silver_upsert
SELECT * EXCLUDE (ingestion_date) FROM stream_silver_upsert
