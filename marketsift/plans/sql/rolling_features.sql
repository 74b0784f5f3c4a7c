-- uses: active_bars
SELECT symbol, date, high, low, close, volume,
       lag(close) OVER history AS close_d2,
       lag(volume) OVER history AS volume_d2,
       avg(close) OVER (history ROWS 49 PRECEDING) AS sma_50,
       avg(close) OVER (history ROWS 199 PRECEDING) AS sma_200,
       avg(close) OVER short_span AS close_60d_mean,
       CASE WHEN min(close) OVER short_span = max(close) OVER short_span THEN 0
            ELSE stddev_pop(close) OVER short_span END AS close_60d_std,
       median(volume::DOUBLE) OVER short_span AS vol_60d_median,
       max(high) OVER long_span AS high_252d_max,
       min(low) OVER long_span AS low_252d_min
FROM active_bars
WINDOW history AS (PARTITION BY symbol ORDER BY date),
       short_span AS (history ROWS BETWEEN 59 PRECEDING AND 1 PRECEDING),
       long_span AS (history ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING)
