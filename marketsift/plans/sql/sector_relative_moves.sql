-- uses: signal_backfill, symbol_sectors
WITH paired AS (
    SELECT symbol, run_date, sector, ret_1d, median(ret_1d) OVER (PARTITION BY sector, run_date) AS sector_ret
    FROM signal_backfill JOIN symbol_sectors USING (symbol)
)
SELECT *,
       CASE WHEN count(ret_1d) OVER span >= 20
                 AND count(DISTINCT sector_ret) FILTER (ret_1d IS NOT NULL) OVER span > 1
            THEN regr_slope(ret_1d, sector_ret) OVER span END AS beta,
       ret_1d - beta * sector_ret AS own_ret
FROM paired
WINDOW span AS (PARTITION BY symbol ORDER BY run_date ROWS BETWEEN 59 PRECEDING AND 1 PRECEDING)
