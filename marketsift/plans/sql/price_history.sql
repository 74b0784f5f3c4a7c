-- uses: anomaly_screen, silver_price_daily
SELECT symbol, run_date, date, close, volume,
       row_number() OVER (PARTITION BY symbol ORDER BY date)::INT AS bar_no
FROM anomaly_screen JOIN silver_price_daily USING (symbol)
WHERE date BETWEEN run_date - 365 AND run_date
