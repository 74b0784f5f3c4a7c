-- uses: price_verdicts, ingest_prices
SELECT symbol, ingestion_date, response_id, coalesce(reason, 'accepted') AS status,
       coalesce(n_bars, 0) AS n_bars, last_date
FROM price_verdicts
LEFT JOIN (
    SELECT symbol, ingestion_date, count(*) AS n_bars, max(date) AS last_date
    FROM ingest_prices
    GROUP BY ALL
) USING (symbol, ingestion_date)
WHERE response_id IS NOT NULL
