-- uses: active_bars
WITH ranges AS (
    SELECT symbol, date, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS last_close,
           open - last_close AS gap,
           CASE WHEN high IS NOT NULL AND low IS NOT NULL AND last_close IS NOT NULL
                THEN greatest(high - low, abs(high - last_close), abs(low - last_close)) END AS true_range
    FROM active_bars
)
SELECT symbol, date, gap,
       avg(true_range) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS atr,
       gap / nullif(atr, 0) AS gap_atr,
       if(gap > 0, 'up', 'down') AS direction
FROM ranges
QUALIFY round(abs(gap_atr), 6) >= 1.5
