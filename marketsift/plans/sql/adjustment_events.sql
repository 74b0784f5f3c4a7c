-- uses: silver_price_daily
WITH steps AS (
    SELECT symbol, date, lag(date) OVER history AS prev_date,
           (adj_close / close) / lag(adj_close / close) OVER history AS split_ratio,
           close / lag(close) OVER history - 1 AS raw_return,
           adj_close / lag(adj_close) OVER history - 1 AS adjusted_return
    FROM silver_price_daily
    WHERE close > 0 AND adj_close > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, prev_date, if(split_ratio > 1, 'split', 'reverse_split') AS kind,
       split_ratio, raw_return, adjusted_return
FROM steps
WHERE round(split_ratio, 6) >= 1.25 OR round(split_ratio, 6) <= 0.8
