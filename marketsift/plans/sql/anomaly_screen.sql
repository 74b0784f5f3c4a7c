-- uses: daily_signals
SELECT symbol, run_date, ret_1d, z_ret_1d, rvol_60, is_52w_high, is_52w_low, flag_200d_cross_up,
       flag_200d_cross_down, event_flag_count, interestingness_score, signal_rank,
       count(*) OVER () AS n_passed
FROM daily_signals
WHERE round(interestingness_score, 6) >= 2
QUALIFY signal_rank <= 50
