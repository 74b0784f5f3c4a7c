-- uses: signal_backfill
WITH latest AS (
    SELECT *, CASE WHEN isfinite(eps_estimate)
                   THEN (eps_actual - eps_estimate) / nullif(abs(eps_estimate), 0) END AS surprise
    FROM earnings_reports
    WHERE period_end IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, period_end ORDER BY ingestion_date DESC, report_id DESC) = 1
)
SELECT r.symbol, period_end, report_id, surprise,
       CASE WHEN surprise IS NULL THEN 'unknown' WHEN round(surprise, 6) >= 0.1 THEN 'beat'
            WHEN round(surprise, 6) <= -0.1 THEN 'miss' ELSE 'in_line' END AS verdict,
       run_date AS reaction_date, ret_1d, rvol_60, interestingness_score
FROM latest r
LEFT JOIN signal_backfill s
    ON s.symbol = r.symbol
    AND epoch_us(run_date + TIME '20:00:00') - epoch_us(announced_at) BETWEEN 1 AND 168 * 3600000000
WHERE isfinite(eps_actual)
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY run_date) = 1
