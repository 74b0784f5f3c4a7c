-- uses: snapshot_bars
WITH marked AS (
    SELECT *, lag((open, high, low, close, adj_close, volume, true)) OVER bar
              IS DISTINCT FROM (open, high, low, close, adj_close, volume, true) AS is_new
    FROM snapshot_bars
    WINDOW bar AS (PARTITION BY symbol, date ORDER BY ingestion_date)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY symbol, date ORDER BY ingestion_date)::INT AS version_no
    FROM marked
)
SELECT symbol, date, version_no, open, high, low, close, adj_close, volume,
       min(ingestion_date) AS known_from,
       lead(min(ingestion_date)) OVER (PARTITION BY symbol, date ORDER BY version_no) AS known_until,
       count(*)::INT AS n_snapshots
FROM numbered
GROUP BY symbol, date, version_no, open, high, low, close, adj_close, volume
