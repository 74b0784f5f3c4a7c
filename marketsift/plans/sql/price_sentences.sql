-- uses: signals_with_events
SELECT symbol, run_date, coalesce(array_to_string(events, '; '), '') AS phrases,
       format('On **{}**, **{}** moved **{} ({}σ)** on **{}×** its 60-day median volume{}.',
              run_date, symbol,
              coalesce(format('{:+.2f}%', ret_1d * 100), 'n/a'),
              coalesce(format('{:.2f}', z_ret_1d), 'n/a'),
              coalesce(format('{:.1f}', rvol_60), 'n/a'),
              CASE WHEN phrases = '' THEN '' ELSE ' and ' || phrases END) AS sentence
FROM signals_with_events
