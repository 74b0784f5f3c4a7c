-- uses: landed_articles, current_news_responses
SELECT * EXCLUDE (response_id, fetched_at)
FROM landed_articles SEMI JOIN current_news_responses USING (response_id)
WHERE pos < 50
