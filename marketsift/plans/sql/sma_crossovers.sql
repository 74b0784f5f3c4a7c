-- uses: rolling_features
WITH crosses AS (
    SELECT *, sma_50 - sma_200 > 1e-7 AS is_above, row_number() OVER history AS bar_no
    FROM rolling_features
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
    QUALIFY is_above <> lag(is_above) OVER history
)
SELECT symbol, date, if(is_above, 'up', 'down') AS direction, sma_50, sma_200,
       lead(date) OVER later AS next_cross_date,
       (lead(bar_no) OVER later - bar_no)::INT AS n_bars,
       lead(close) OVER later / nullif(close, 0) - 1 AS trend_return
FROM crosses
WINDOW later AS (PARTITION BY symbol ORDER BY date)
