WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS n_urls
    FROM (SELECT DISTINCT symbol, url FROM news_articles WHERE url <> '')
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_shared,
       a.n_urls AS n_urls_a, b.n_urls AS n_urls_b, n_shared / (n_urls_a + n_urls_b - n_shared) AS jaccard
FROM mentions a JOIN mentions b ON a.url = b.url AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.n_urls, b.n_urls
HAVING n_shared >= 2
