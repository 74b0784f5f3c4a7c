-- uses: anomaly_screen, daily_signals, signal_backfill, available_dates
WITH recent AS (
    SELECT symbol, run_date, ret_1d
    FROM signal_backfill JOIN available_dates ON date = run_date
    WHERE recency_rank BETWEEN 2 AND 61 AND ret_1d IS NOT NULL
), pairs AS (
    SELECT a.symbol, b.symbol AS peer_symbol, count(*)::INT AS n_common, corr(a.ret_1d, b.ret_1d) AS correlation
    FROM recent a JOIN recent b ON a.run_date = b.run_date AND a.symbol <> b.symbol
    WHERE a.symbol IN (SELECT symbol FROM anomaly_screen)
    GROUP BY a.symbol, b.symbol
    HAVING n_common >= 30 AND min(a.ret_1d) < max(a.ret_1d) AND min(b.ret_1d) < max(b.ret_1d)
)
SELECT p.symbol, peer_symbol,
       row_number() OVER (PARTITION BY p.symbol ORDER BY round(correlation, 6) DESC, peer_symbol)::INT AS peer_rank,
       n_common, correlation, ret_1d AS peer_ret_1d, interestingness_score AS peer_score
FROM pairs p LEFT JOIN daily_signals d ON d.symbol = peer_symbol
QUALIFY peer_rank <= 5
