SELECT date, count(DISTINCT symbol) AS n_symbols,
       row_number() OVER (ORDER BY date DESC)::INT AS recency_rank
FROM bronze_prices
WHERE date IS NOT NULL
GROUP BY date
