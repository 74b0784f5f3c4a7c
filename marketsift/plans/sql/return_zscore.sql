-- uses: signal_backfill
SELECT symbol, run_date, ret_1d,
       avg(ret_1d) OVER span AS ret_mean,
       stddev_pop(ret_1d) OVER span AS ret_std,
       CASE WHEN ret_std >= 1e-12 THEN (ret_1d - ret_mean) / ret_std END AS ret_z,
       (round(abs(ret_z), 6) >= 2) IS TRUE AS flag_return_move,
       flag_return_move <> flag_large_move AS disagrees
FROM signal_backfill
WINDOW span AS (PARTITION BY symbol ORDER BY run_date ROWS BETWEEN 59 PRECEDING AND 1 PRECEDING)
