SELECT *
FROM (
    SELECT symbol, date,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
           volume, ingestion_date
    FROM bronze_prices
    WHERE date IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY symbol, date, ingestion_date
    ORDER BY open DESC, high DESC, low DESC, close DESC, adj_close DESC, volume DESC) = 1
