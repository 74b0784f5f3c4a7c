-- uses: landed_articles, lexicon
-- Archived articles have an article_id and landed ones a response_id.
WITH articles AS (
    SELECT *, lower(coalesce(title, '') || ' ' || coalesce(text, '')) AS content,
           coalesce(nullif(publisheddate, ''), published_at) AS published
    FROM (SELECT DISTINCT * FROM news_articles UNION ALL BY NAME SELECT * FROM landed_articles)
)
SELECT *,
       (SELECT coalesce(sum(polarity), 0) FROM lexicon WHERE contains(content, phrase))::INT AS sentiment,
       try_cast(CASE
           WHEN regexp_full_match(published, '\d{4}-\d\d-\d\d') THEN published || ' 00:00:00Z'
           WHEN regexp_full_match(published, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
           THEN published || 'Z'
           WHEN regexp_full_match(published, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
           THEN published
       END AS TIMESTAMPTZ) AS published_ts
FROM articles
