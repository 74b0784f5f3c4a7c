-- uses: rolling_features
WITH measured AS (
    SELECT symbol, date AS run_date,
           (close - close_d2) / nullif(close_d2, 0) AS ret_1d,
           (close - close_60d_mean) / nullif(close_60d_std, 0) AS z_ret_1d,
           volume / nullif(vol_60d_median, 0) AS rvol_60,
           round(high, 6) >= round(high_252d_max, 6) AS is_52w_high,
           round(low, 6) <= round(low_252d_min, 6) AS is_52w_low,
           lag(round(close, 6) > round(sma_200, 6)) OVER (PARTITION BY symbol ORDER BY date) AS above_200_prev,
           round(close, 6) > round(sma_200, 6) AS above_200_curr
    FROM rolling_features
)
SELECT *,
       above_200_prev IS FALSE AND above_200_curr IS TRUE AS flag_200d_cross_up,
       above_200_prev IS TRUE AND above_200_curr IS FALSE AS flag_200d_cross_down,
       (round(abs(z_ret_1d), 6) >= 2) IS TRUE AS flag_large_move,
       (round(rvol_60, 6) >= 2) IS TRUE AS flag_high_rvol,
       is_52w_high IS TRUE AND flag_high_rvol AS flag_52w_high,
       is_52w_low IS TRUE AND flag_high_rvol AS flag_52w_low,
       flag_200d_cross_up::INT + flag_200d_cross_down::INT + flag_large_move::INT
           + flag_high_rvol::INT + flag_52w_high::INT + flag_52w_low::INT AS event_flag_count,
       0.5 * least(coalesce(abs(z_ret_1d), 0), 4) + 0.3 * least(coalesce(rvol_60, 0), 5)
           + 0.2 * event_flag_count::DOUBLE AS interestingness_score,
       round(interestingness_score, 6) >= 2 AS passed
FROM measured
