-- uses: silver_price_daily, rolling_features, ranked_signals
SELECT s.symbol, s.run_date, p.close AS close_d1, p.open AS open_d1, p.high AS high_d1,
       p.low AS low_d1, p.volume AS volume_d1,
       f.* EXCLUDE (symbol, date, high, low, close, volume),
       s.* EXCLUDE (symbol, run_date, passed)
FROM ranked_signals s
JOIN silver_price_daily p ON p.symbol = s.symbol AND p.date = s.run_date
JOIN rolling_features f ON f.symbol = s.symbol AND f.date = s.run_date
WHERE s.run_date = (SELECT max(date) FROM silver_price_daily)
