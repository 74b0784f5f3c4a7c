-- uses: article_sentiment, scored_archive
SELECT sentiment_label, term, count(*) AS estimated_count,
       sum(count(*)) OVER (PARTITION BY sentiment_label)::BIGINT AS n_terms
FROM (
    SELECT sentiment_label, unnest(regexp_extract_all(lower(title), '\pL+')) AS term
    FROM article_sentiment JOIN scored_archive USING (article_id)
)
WHERE length(term) >= 4
GROUP BY sentiment_label, term
QUALIFY estimated_count * 200 >= n_terms
