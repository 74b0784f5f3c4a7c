-- uses: signals_with_closes
WITH islands AS (
    SELECT *, max(run_date) OVER (PARTITION BY symbol) AS last_date,
           row_number() OVER (PARTITION BY symbol ORDER BY run_date)
               - row_number() OVER (PARTITION BY symbol, passed ORDER BY run_date) AS island
    FROM signals_with_closes
)
SELECT symbol, min(run_date) AS start_date, max(run_date) AS end_date, count(*)::INT AS n_bars,
       first(run_date ORDER BY round(interestingness_score, 6) DESC, run_date) AS peak_date,
       first(interestingness_score ORDER BY round(interestingness_score, 6) DESC, run_date) AS peak_score,
       last(close ORDER BY run_date) / nullif(first(close_d2 ORDER BY run_date), 0) - 1 AS streak_return,
       max(run_date) = last_date AS is_ongoing
FROM islands
WHERE passed
GROUP BY symbol, island, last_date
