-- uses: signal_backfill, symbol_sectors
SELECT run_date,
       CASE grouping(u.sector, u.sub_sector) WHEN 0 THEN 'sub_sector' WHEN 1 THEN 'sector' ELSE 'market' END
           AS group_level,
       coalesce(u.sector, 'ALL') AS sector, coalesce(u.sub_sector, 'ALL') AS sub_sector,
       count(*) AS n_symbols, count(*) FILTER (passed) AS n_passed, avg(ret_1d) AS mean_return,
       max(interestingness_score) AS max_score,
       first(symbol ORDER BY round(interestingness_score, 6) DESC, symbol) AS top_symbol
FROM signal_backfill JOIN symbol_sectors u USING (symbol)
GROUP BY run_date, ROLLUP (u.sector, u.sub_sector)
