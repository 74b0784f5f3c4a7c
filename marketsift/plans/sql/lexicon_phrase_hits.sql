-- uses: lexicon, scored_archive
SELECT phrase, polarity, count(article_id) AS n_articles,
       count(*) FILTER (NOT regexp_matches(content, '(^|[^a-z])' || phrase || '($|[^a-z])')) AS n_inside_words,
       count(*) FILTER (tone IN ('positive', 'negative', 'neutral')) AS n_labelled,
       count(*) FILTER (tone = if(polarity = 1, 'positive', 'negative')) AS n_agreeing
FROM lexicon
LEFT JOIN scored_archive ON contains(content, phrase)
LEFT JOIN article_labels USING (article_id)
GROUP BY phrase, polarity
