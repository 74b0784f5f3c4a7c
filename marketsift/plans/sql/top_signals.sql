-- uses: daily_signals
SELECT signal_rank, symbol, run_date, ret_1d, z_ret_1d, rvol_60, event_flag_count, interestingness_score
FROM daily_signals
WHERE signal_rank <= 10
