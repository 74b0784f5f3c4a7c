SELECT symbol, row_number() OVER (ORDER BY symbol)::INT AS fetch_order, ingestion_date
FROM (SELECT DISTINCT symbol, ingestion_date FROM bronze_universe)
WHERE symbol IS NOT NULL AND ingestion_date = (SELECT max(ingestion_date) FROM bronze_universe)
