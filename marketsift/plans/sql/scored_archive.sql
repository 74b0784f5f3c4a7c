-- uses: scored_articles
SELECT * FROM scored_articles WHERE article_id IS NOT NULL
