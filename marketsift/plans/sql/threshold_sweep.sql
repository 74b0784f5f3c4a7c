-- uses: signal_backfill
WITH passing AS (
    SELECT tenths, symbol, run_date, row_number() OVER (PARTITION BY tenths, run_date) AS place
    FROM range(101) thresholds(tenths)
    LEFT JOIN signal_backfill ON round(interestingness_score, 6) >= tenths / 10
)
SELECT tenths::INT AS min_score_tenths, count(symbol) AS n_passed, count(DISTINCT symbol) AS n_symbols,
       count(DISTINCT run_date) AS n_dates, count(symbol) FILTER (place = 51) AS n_dates_over_50,
       count(symbol) FILTER (place <= 50) AS n_listed
FROM passing
GROUP BY tenths
