-- uses: scored_versions, current_news_responses
-- Archived articles have an article_id and current ones have none.
SELECT * EXCLUDE (response_id)
FROM scored_versions
WHERE article_id IS NOT NULL
   OR pos < 50 AND response_id IN (SELECT response_id FROM current_news_responses)
