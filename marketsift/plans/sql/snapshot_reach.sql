-- uses: silver_price_upsert, silver_universe
WITH bars AS (
    SELECT symbol, date, change_kind IN ('inserted', 'updated') AS is_changed,
           bool_or(is_changed) OVER (
               PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND 251 FOLLOWING) AS is_near
    FROM silver_price_upsert SEMI JOIN silver_universe USING (symbol)
)
SELECT symbol, date_trunc('month', date)::DATE AS period, count(*) AS n_bars,
       bool_or(is_changed) AS has_change, bool_or(is_near) AS is_in_reach
FROM bars
GROUP BY ALL
