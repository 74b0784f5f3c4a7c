-- uses: daily_signals
SELECT symbol, run_date,
       format('**{}** – score: {:.2f}, 1D move: {}, z={}', symbol, interestingness_score,
              coalesce(format('{:.2f}%', ret_1d * 100), 'n/a'),
              coalesce(format('{:.2f}', z_ret_1d), 'n/a')) AS caption,
       CASE WHEN z_ret_1d IS NULL THEN 'a move'
            WHEN round(abs(z_ret_1d), 6) < 0.5 THEN 'a very small move'
            WHEN round(abs(z_ret_1d), 6) < 1.5 THEN 'a small move'
            WHEN round(abs(z_ret_1d), 6) < 2.5 THEN 'a moderate move'
            WHEN round(abs(z_ret_1d), 6) < 4 THEN 'a large move'
            ELSE 'an extreme move' END AS magnitude
FROM daily_signals
