-- uses: ranked_signals
SELECT run_date, count(*) AS n_symbols, count(*) FILTER (passed) AS n_passed,
       count(*) FILTER (is_listed) AS n_listed,
       max(interestingness_score) FILTER (is_listed) AS max_score,
       avg(abs(z_ret_1d)) FILTER (is_listed) AS mean_abs_z
FROM (SELECT *, passed AND signal_rank <= 50 AS is_listed FROM ranked_signals)
GROUP BY run_date
