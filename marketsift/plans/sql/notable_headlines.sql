-- uses: scored_articles
SELECT symbol,
       row_number() OVER (
           PARTITION BY symbol ORDER BY published_ts DESC, abs(sentiment) DESC, pos)::INT AS headline_rank,
       pos, published_ts, sentiment,
       regexp_replace(title, '[\t-\r\x{85}\p{Z}.–—-]+$', '') AS headline
FROM scored_articles
WHERE article_id IS NULL
QUALIFY headline_rank <= 3 AND title <> ''
