-- uses: active_bars
WITH moves AS (
    SELECT symbol, date, lag(close, 60) OVER (PARTITION BY symbol ORDER BY date) AS earlier_close,
           close / earlier_close - 1 AS ret_60
    FROM active_bars
    QUALIFY close > 0 AND earlier_close > 0
)
SELECT symbol, date, ret_60,
       CASE WHEN count(*) OVER (PARTITION BY date) = 1 THEN 0.5
            ELSE percent_rank() OVER (PARTITION BY date ORDER BY round(ret_60, 9)) END AS rs_pct,
       CASE WHEN rs_pct >= 0.9 THEN 'top' WHEN rs_pct <= 0.1 THEN 'bottom' ELSE 'middle' END AS rs_class
FROM moves
