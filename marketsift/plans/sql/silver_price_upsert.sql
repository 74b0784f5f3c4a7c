-- uses: snapshot_bars
SELECT *,
       CASE WHEN ingestion_date < (SELECT max(ingestion_date) FROM bronze_prices) THEN 'untouched'
            WHEN lag(ingestion_date) OVER bar IS NULL THEN 'inserted'
            WHEN lag((open, high, low, close, adj_close, volume)) OVER bar
                 IS DISTINCT FROM (open, high, low, close, adj_close, volume) THEN 'updated'
            ELSE 'confirmed' END AS change_kind
FROM snapshot_bars
WINDOW bar AS (PARTITION BY symbol, date ORDER BY ingestion_date)
QUALIFY lead(ingestion_date) OVER bar IS NULL
