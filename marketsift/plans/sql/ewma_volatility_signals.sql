-- uses: signal_backfill
WITH histories AS (
    SELECT symbol, run_date, ret_1d, list(ret_1d * ret_1d) FILTER (ret_1d IS NOT NULL) OVER (
        PARTITION BY symbol ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS squares
    FROM signal_backfill
)
SELECT *, ret_1d / nullif(prior_volatility, 0) AS shock, (round(abs(shock), 6) >= 2) IS TRUE AS flag_shock
FROM (
    SELECT symbol, run_date, ret_1d,
           sqrt(list_reduce(nullif(squares, []), lambda v, square: 0.94 * v + 0.06 * square)) AS prior_volatility
    FROM histories
)
