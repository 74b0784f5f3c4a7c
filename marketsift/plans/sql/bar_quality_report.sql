-- uses: silver_price_daily, silver_universe
WITH symbols AS (
    SELECT symbol FROM bronze_prices UNION SELECT symbol FROM silver_universe
), raw AS (
    SELECT symbol, count(ingestion_date) AS n_raw, count(ingestion_date) - count(date) AS n_undated
    FROM symbols LEFT JOIN bronze_prices USING (symbol)
    GROUP BY symbol
)
SELECT symbol, symbol IN (SELECT symbol FROM silver_universe) AS in_universe, n_raw, n_undated,
       count(date) AS n_bars, min(date) AS first_date, max(date) AS last_date,
       count(date) FILTER (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL)
           AS n_incomplete,
       count(date) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0) AS n_bad_sign,
       count(date) FILTER (high < low OR high < open OR high < close OR low > open OR low > close)
           AS n_bad_range,
       count(date) FILTER (volume = 0) AS n_zero_volume
FROM raw LEFT JOIN silver_price_daily USING (symbol)
GROUP BY symbol, n_raw, n_undated
