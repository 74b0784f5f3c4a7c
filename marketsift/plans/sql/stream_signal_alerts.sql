-- uses: signal_backfill
SELECT symbol, run_date, ret_1d, z_ret_1d, rvol_60, event_flag_count, interestingness_score
FROM signal_backfill
WHERE passed
