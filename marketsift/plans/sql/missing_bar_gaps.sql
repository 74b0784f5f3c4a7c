-- uses: current_members, available_dates, silver_price_daily
WITH grid AS (
    SELECT symbol, unnest((SELECT list(date) FROM available_dates)) AS date FROM current_members
), marked AS (
    SELECT g.symbol, g.date, p.date IS NULL AS is_missing,
           count(p.date) OVER (PARTITION BY g.symbol ORDER BY g.date) AS bars_so_far,
           count(p.date) OVER (PARTITION BY g.symbol) AS n_bars,
           min(p.date) OVER (PARTITION BY g.symbol ORDER BY g.date DESC) AS next_bar
    FROM grid g LEFT JOIN silver_price_daily p ON p.symbol = g.symbol AND p.date = g.date
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS n_missing,
       min(next_bar) AS resumed_on
FROM marked
WHERE is_missing AND (bars_so_far > 0 OR n_bars = 0)
GROUP BY symbol, bars_so_far
