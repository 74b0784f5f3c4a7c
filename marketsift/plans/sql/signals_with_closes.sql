-- uses: signal_backfill, rolling_features
SELECT s.*, f.close, f.close_d2
FROM signal_backfill s JOIN rolling_features f ON f.symbol = s.symbol AND f.date = s.run_date
