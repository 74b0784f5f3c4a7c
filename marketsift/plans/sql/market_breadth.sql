-- uses: signal_backfill
SELECT run_date, count(*) AS n_symbols,
       count(*) FILTER (ret_1d > 0) AS n_up, count(*) FILTER (ret_1d < 0) AS n_down,
       count(*) FILTER (is_52w_high) AS n_highs, count(*) FILTER (is_52w_low) AS n_lows,
       avg(above_200_curr::INT) AS share_above_200, median(ret_1d) AS median_return,
       sum(n_up - n_down) OVER (ORDER BY run_date)::BIGINT AS advance_decline_line
FROM signal_backfill
GROUP BY run_date
