-- uses: snapshot_bars
SELECT *
FROM snapshot_bars
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY symbol, date)
