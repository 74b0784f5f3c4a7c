-- uses: active_bars
SELECT symbol, date, volume, avg(volume) OVER span AS vol_mean, stddev_pop(volume) OVER span AS vol_std,
       (volume - vol_mean) / nullif(vol_std, 0) AS vol_z
FROM active_bars
WINDOW span AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 59 PRECEDING AND 1 PRECEDING)
QUALIFY min(volume) OVER span < max(volume) OVER span AND round(vol_z, 6) >= 2
