-- uses: ranked_signals
SELECT run_date, symbol, signal_rank, ret_1d, z_ret_1d, rvol_60, event_flag_count, interestingness_score
FROM ranked_signals
WHERE passed AND signal_rank <= 50
