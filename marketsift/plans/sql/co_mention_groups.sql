-- uses: co_mention_links
WITH RECURSIVE reachable(symbol, other) AS (
    SELECT DISTINCT symbol, symbol FROM news_articles
    UNION
    SELECT r.symbol, l.neighbour FROM reachable r JOIN co_mention_links l ON l.symbol = r.other
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size
FROM reachable
GROUP BY symbol
