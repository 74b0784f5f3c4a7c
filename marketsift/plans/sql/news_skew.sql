-- uses: scored_articles
SELECT symbol, count(sentiment)::INT AS n_articles,
       count(*) FILTER (sentiment > 0)::INT AS n_positive,
       count(*) FILTER (sentiment < 0)::INT AS n_negative,
       count(*) FILTER (sentiment = 0)::INT AS n_neutral,
       CASE WHEN n_articles > 0 THEN ['negative', 'mixed', 'positive'][sign(n_positive - n_negative) + 2] END AS skew
FROM (SELECT DISTINCT symbol FROM news_payloads)
LEFT JOIN (SELECT * FROM scored_articles WHERE article_id IS NULL) USING (symbol)
GROUP BY symbol
